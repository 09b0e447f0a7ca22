-- Codes labelled in runs 5 and 6 with different labels (null-safe).
WITH rows AS (SELECT DISTINCT run_id, code, prediction FROM label_updates),
b AS (SELECT code, prediction FROM rows WHERE run_id = 5),
a AS (SELECT code, prediction FROM rows WHERE run_id = 6)
SELECT b.code, b.prediction AS before_prediction, a.prediction AS after_prediction
FROM b JOIN a USING (code)
WHERE b.prediction IS DISTINCT FROM a.prediction
