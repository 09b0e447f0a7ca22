-- Revisions that arrived over an hour after the edit, or before it.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM product_revisions ORDER BY rev_id),
l AS (
  SELECT rev_id, code, editor, edited_at, arrived_at,
         (epoch_us(arrived_at) - epoch_us(edited_at)) / 1e6 AS lag_seconds
  FROM r
)
SELECT rev_id, code, editor, edited_at, arrived_at, lag_seconds::DOUBLE AS lag_seconds
FROM l WHERE lag_seconds > 3600 OR lag_seconds < 0
