-- Revisions, distinct codes and distinct non-null editors per hour of edit time.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM product_revisions ORDER BY rev_id)
SELECT time_bucket(INTERVAL 1 HOUR, edited_at) AS window_start,
       count(*) AS revisions, count(DISTINCT code) AS codes, count(DISTINCT editor) AS editors
FROM r GROUP BY 1
