-- Silhouette of the stored labels in saved model 1's scaled space (pairwise definition).
WITH complete AS (
  SELECT * FROM food
  WHERE code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL
  AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)
  AND energy_100g IS NOT NULL AND NOT isnan(energy_100g)
  AND fat_100g IS NOT NULL AND NOT isnan(fat_100g)
  AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g)
  AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g)
  AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g)
  AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g)
  AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g)
  AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g)
  AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)
  AND salt_100g IS NOT NULL AND NOT isnan(salt_100g)
  AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g)
  AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g)
  AND iron_100g IS NOT NULL AND NOT isnan(iron_100g)
  AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g)
),
long AS (
  UNPIVOT (SELECT code,
       energy_kcal_100g,
       energy_100g,
       fat_100g,
       saturated_fat_100g,
       trans_fat_100g,
       cholesterol_100g,
       carbohydrates_100g,
       sugars_100g,
       fiber_100g,
       proteins_100g,
       salt_100g,
       sodium_100g,
       calcium_100g,
       iron_100g,
       nutrition_score_fr_100g
    FROM complete WHERE prediction IS NOT NULL)
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g
  INTO NAME feature VALUE x
),
stats AS (SELECT DISTINCT model_id, pos, feature, std FROM scaler_stats WHERE model_id = 1),
scaled AS (
  SELECT l.code, list(CASE WHEN st.std = 0 THEN 0.0 ELSE l.x::DOUBLE / st.std END ORDER BY st.pos) AS s
  FROM long l JOIN stats st ON st.feature = l.feature GROUP BY l.code
),
labelled AS (
  SELECT s.code, s.s, c.prediction FROM scaled s JOIN complete c USING (code)
  WHERE list_bool_and(list_transform(s.s, lambda v: isfinite(v)))
),
pairs AS (
  SELECT x.code, x.prediction AS cx, y.prediction AS cy,
         list_sum(list_transform(generate_series(1, len(x.s)),
                  lambda i: (x.s[i] - y.s[i]) * (x.s[i] - y.s[i]))) AS d
  FROM labelled x JOIN labelled y ON x.code <> y.code
),
per_cluster AS (SELECT code, cx, cy, avg(d) AS md FROM pairs GROUP BY code, cx, cy),
ab AS (
  SELECT code, max(CASE WHEN cy = cx THEN md END) AS a, min(CASE WHEN cy <> cx THEN md END) AS b
  FROM per_cluster GROUP BY code
),
sil AS (
  SELECT l.code, l.prediction AS cluster,
         CASE WHEN ab.a IS NULL OR ab.b IS NULL THEN 0.0 WHEN ab.a = ab.b THEN 0.0
              ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
  FROM labelled l LEFT JOIN ab USING (code)
)
SELECT count(*) AS rows, count(DISTINCT cluster)::INT AS clusters,
       CASE WHEN count(DISTINCT cluster) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM sil
