-- The label of the greatest run per code.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY run_id DESC) AS rn
  FROM (SELECT DISTINCT code, run_id, prediction, scored_at FROM label_updates)
)
SELECT code, run_id, prediction, scored_at FROM ranked WHERE rn = 1
