-- Adjusted Rand index of each two runs over the codes that both gave a label.
WITH rows AS (SELECT DISTINCT run_id, code, prediction FROM label_updates),
runs AS (SELECT DISTINCT run_id FROM label_updates),
pairs AS (SELECT a.run_id AS run_a, b.run_id AS run_b FROM runs a JOIN runs b ON a.run_id < b.run_id),
common AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.prediction AS pa, b.prediction AS pb
  FROM rows a JOIN rows b ON a.code = b.code AND a.run_id < b.run_id
  WHERE a.prediction IS NOT NULL AND b.prediction IS NOT NULL
),
n AS (SELECT run_a, run_b, count(*)::DOUBLE AS n FROM common GROUP BY ALL),
s AS (SELECT run_a, run_b, sum(c * (c - 1) / 2) AS s
      FROM (SELECT run_a, run_b, pa, pb, count(*)::DOUBLE AS c FROM common GROUP BY ALL) GROUP BY ALL),
a AS (SELECT run_a, run_b, sum(c * (c - 1) / 2) AS a
      FROM (SELECT run_a, run_b, pa, count(*)::DOUBLE AS c FROM common GROUP BY ALL) GROUP BY ALL),
b AS (SELECT run_a, run_b, sum(c * (c - 1) / 2) AS b
      FROM (SELECT run_a, run_b, pb, count(*)::DOUBLE AS c FROM common GROUP BY ALL) GROUP BY ALL),
e AS (SELECT *, CASE WHEN n >= 2 THEN a * b / (n * (n - 1) / 2) END AS e
      FROM pairs LEFT JOIN n USING (run_a, run_b) LEFT JOIN s USING (run_a, run_b)
      LEFT JOIN a USING (run_a, run_b) LEFT JOIN b USING (run_a, run_b))
SELECT run_a, run_b, coalesce(n, 0)::BIGINT AS codes,
       CASE WHEN n >= 2 THEN CASE WHEN (a + b) / 2 = e THEN 1 ELSE (s - e) / ((a + b) / 2 - e) END END AS agreement
FROM e
