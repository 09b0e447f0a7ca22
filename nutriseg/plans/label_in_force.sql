-- The latest label of a revision's product that is not after the edit.
WITH revisions AS (SELECT DISTINCT rev_id, code, edited_at FROM product_revisions)
SELECT r.rev_id, r.code, r.edited_at, l.run_id, l.prediction, l.scored_at
FROM revisions r
LEFT JOIN (SELECT DISTINCT code, run_id, prediction, scored_at FROM label_updates) l
  ON l.code = r.code AND l.scored_at <= r.edited_at
QUALIFY row_number() OVER (
  PARTITION BY r.rev_id ORDER BY l.scored_at DESC NULLS LAST, l.run_id DESC NULLS LAST
) = 1
