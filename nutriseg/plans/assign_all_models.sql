-- Nearest centre and squared distance of every complete product under each saved model.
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
    FROM complete)
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g
  INTO NAME feature VALUE x
),
stats AS (SELECT DISTINCT model_id, pos, feature, std FROM scaler_stats),
centres AS (SELECT DISTINCT model_id, cluster, center FROM cluster_centres),
scaled AS (
  SELECT l.code, st.model_id,
         list(CASE WHEN st.std = 0 THEN 0.0 ELSE l.x::DOUBLE / st.std END ORDER BY st.pos) AS s
  FROM long l JOIN stats st ON st.feature = l.feature
  GROUP BY l.code, st.model_id
),
finite AS (
  SELECT * FROM scaled WHERE list_bool_and(list_transform(s, lambda v: isfinite(v)))
),
dist AS (
  SELECT f.code, f.model_id, c.cluster,
         list_sum(list_transform(generate_series(1, len(f.s)),
                  lambda i: (f.s[i] - c.center[i]) * (f.s[i] - c.center[i]))) AS distance
  FROM finite f JOIN centres c USING (model_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, model_id ORDER BY distance, cluster) AS rn
  FROM dist
),
best AS (
  SELECT code, model_id, cluster::INT AS prediction, distance FROM ranked WHERE rn = 1
)
SELECT code, model_id, prediction, distance FROM best
