-- Each code's label from its latest run, and the number of runs that labelled it.
WITH rows AS (SELECT DISTINCT run_id, code, prediction, scored_at FROM label_updates),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY run_id DESC) AS rn,
         count(DISTINCT run_id) OVER (PARTITION BY code) AS runs
  FROM rows
)
SELECT code, run_id, prediction, scored_at, runs FROM ranked WHERE rn = 1
