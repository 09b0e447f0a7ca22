-- Squared distance between every pair of centres of each saved model.
WITH centres AS (SELECT DISTINCT model_id, cluster, center FROM cluster_centres)
SELECT a.model_id, a.cluster AS a, b.cluster AS b,
       list_sum(list_transform(generate_series(1, len(a.center)),
                lambda i: (a.center[i] - b.center[i]) * (a.center[i] - b.center[i]))) AS distance
FROM centres a JOIN centres b ON a.model_id = b.model_id AND a.cluster < b.cluster
