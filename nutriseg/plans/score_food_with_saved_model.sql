-- Saved model 1's label and squared distance for every complete product; null for infinite scaled values.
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
  UNPIVOT (SELECT code, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g,
                  cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g,
                  salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g
           FROM complete)
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g,
     cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g,
     salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g
  INTO NAME feature VALUE x
),
stats AS (SELECT DISTINCT pos, feature, std FROM scaler_stats WHERE model_id = 1),
centres AS (SELECT DISTINCT cluster, center FROM cluster_centres WHERE model_id = 1),
scaled AS (
  SELECT l.code, list(CASE WHEN st.std = 0 THEN 0.0 ELSE l.x::DOUBLE / st.std END ORDER BY st.pos) AS s
  FROM long l JOIN stats st ON st.feature = l.feature GROUP BY l.code
),
dist AS (
  SELECT s.code, c.cluster,
         list_sum(list_transform(generate_series(1, len(s.s)),
                  lambda i: (s.s[i] - c.center[i]) * (s.s[i] - c.center[i]))) AS distance
  FROM scaled s, centres c
  WHERE list_bool_and(list_transform(s.s, lambda v: isfinite(v)))
),
best AS (
  SELECT code, cluster::INT AS prediction, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY distance, cluster) AS rn FROM dist
  ) WHERE rn = 1
)
SELECT s.code, b.prediction, b.distance FROM scaled s LEFT JOIN best b USING (code)
