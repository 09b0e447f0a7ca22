-- Mean of each feature per exact category over complete products.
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
  UNPIVOT (SELECT code, categories_en, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g FROM complete)
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g INTO NAME feature VALUE x
)
SELECT categories_en, feature, count(*) AS n, avg(x::DOUBLE) AS mean
FROM long GROUP BY categories_en, feature
