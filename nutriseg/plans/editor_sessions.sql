-- Runs of an editor's edits with at most 30 minutes from each to the next.
WITH edits AS (SELECT DISTINCT rev_id, editor, edited_at, code FROM product_revisions WHERE editor IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN edited_at <= lag(edited_at) OVER by_time + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM edits WINDOW by_time AS (PARTITION BY editor ORDER BY edited_at, rev_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY editor ORDER BY edited_at, rev_id) AS session FROM marked)
SELECT editor, min(edited_at) AS first_edit, max(edited_at) AS last_edit, count(*) AS revisions, count(DISTINCT code) AS codes
FROM numbered GROUP BY editor, session
