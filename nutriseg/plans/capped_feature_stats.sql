-- Count, mean and sample std of each feature over the first 10000 complete rows by md5(code), code.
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
kept AS (SELECT * FROM complete ORDER BY md5(code), code LIMIT 10000),
long AS (
  UNPIVOT (SELECT code, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g FROM kept)
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g INTO NAME feature VALUE x
),
feature_pos(feature, pos) AS (VALUES
  ('energy_kcal_100g', 0),
  ('energy_100g', 1),
  ('fat_100g', 2),
  ('saturated_fat_100g', 3),
  ('trans_fat_100g', 4),
  ('cholesterol_100g', 5),
  ('carbohydrates_100g', 6),
  ('sugars_100g', 7),
  ('fiber_100g', 8),
  ('proteins_100g', 9),
  ('salt_100g', 10),
  ('sodium_100g', 11),
  ('calcium_100g', 12),
  ('iron_100g', 13),
  ('nutrition_score_fr_100g', 14)
),
agg AS (
  SELECT feature, count(*) AS n, avg(x::DOUBLE) AS mean,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(x::DOUBLE) END AS std,
         min(x::DOUBLE) AS min, max(x::DOUBLE) AS max
  FROM long GROUP BY feature
)
SELECT p.pos::INT AS pos, p.feature, a.n, a.mean, a.std
FROM feature_pos p JOIN agg a USING (feature)
