-- The ten most revised codes and their share of all distinct revisions.
WITH per AS (SELECT code, count(DISTINCT rev_id) AS revisions FROM product_revisions GROUP BY code),
tot AS (SELECT count(DISTINCT rev_id) AS t FROM product_revisions)
SELECT (row_number() OVER (ORDER BY revisions DESC, code))::INT AS rank, code, revisions,
       revisions::DOUBLE / tot.t AS share
FROM per, tot
ORDER BY revisions DESC, code LIMIT 10
