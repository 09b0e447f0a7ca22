-- (run, code) pairs with more than one row, and whether the copies disagree.
SELECT run_id, code, count(*) AS copies,
       count(DISTINCT (prediction, scored_at)) > 1
         OR (count(*) FILTER (WHERE prediction IS NULL) BETWEEN 1 AND count(*) - 1) AS conflicting
FROM label_updates GROUP BY run_id, code HAVING count(*) > 1
