-- Products per stored label and share of all rows.
SELECT prediction, count(*) AS products, count(*)::DOUBLE / (SELECT count(*) FROM food) AS share
FROM food GROUP BY prediction
