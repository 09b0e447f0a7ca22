-- Codes per label per run, share of the run and scoring time range.
WITH rows AS (SELECT DISTINCT run_id, code, prediction, scored_at FROM label_updates),
tot AS (SELECT run_id, count(DISTINCT code) AS t FROM rows GROUP BY run_id)
SELECT r.run_id, r.prediction, count(DISTINCT r.code) AS codes,
       count(DISTINCT r.code)::DOUBLE / any_value(tot.t) AS share,
       min(r.scored_at) AS first_scored, max(r.scored_at) AS last_scored
FROM rows r JOIN tot USING (run_id)
GROUP BY r.run_id, r.prediction
