-- The first 10000 complete products by md5(code), code, with feature and scaled arrays.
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
s AS (SELECT CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(energy_kcal_100g::DOUBLE) END AS std0, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(energy_100g::DOUBLE) END AS std1, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(fat_100g::DOUBLE) END AS std2, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(saturated_fat_100g::DOUBLE) END AS std3, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(trans_fat_100g::DOUBLE) END AS std4, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(cholesterol_100g::DOUBLE) END AS std5, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(carbohydrates_100g::DOUBLE) END AS std6, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(sugars_100g::DOUBLE) END AS std7, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(fiber_100g::DOUBLE) END AS std8, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(proteins_100g::DOUBLE) END AS std9, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(salt_100g::DOUBLE) END AS std10, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(sodium_100g::DOUBLE) END AS std11, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(calcium_100g::DOUBLE) END AS std12, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(iron_100g::DOUBLE) END AS std13, CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(nutrition_score_fr_100g::DOUBLE) END AS std14 FROM kept)
SELECT code, product_name, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g, categories_en,
       [energy_kcal_100g::DOUBLE, energy_100g::DOUBLE, fat_100g::DOUBLE, saturated_fat_100g::DOUBLE, trans_fat_100g::DOUBLE, cholesterol_100g::DOUBLE, carbohydrates_100g::DOUBLE, sugars_100g::DOUBLE, fiber_100g::DOUBLE, proteins_100g::DOUBLE, salt_100g::DOUBLE, sodium_100g::DOUBLE, calcium_100g::DOUBLE, iron_100g::DOUBLE, nutrition_score_fr_100g::DOUBLE] AS features,
       [CASE WHEN s.std0 = 0 THEN 0.0 ELSE energy_kcal_100g::DOUBLE / s.std0 END, CASE WHEN s.std1 = 0 THEN 0.0 ELSE energy_100g::DOUBLE / s.std1 END, CASE WHEN s.std2 = 0 THEN 0.0 ELSE fat_100g::DOUBLE / s.std2 END, CASE WHEN s.std3 = 0 THEN 0.0 ELSE saturated_fat_100g::DOUBLE / s.std3 END, CASE WHEN s.std4 = 0 THEN 0.0 ELSE trans_fat_100g::DOUBLE / s.std4 END, CASE WHEN s.std5 = 0 THEN 0.0 ELSE cholesterol_100g::DOUBLE / s.std5 END, CASE WHEN s.std6 = 0 THEN 0.0 ELSE carbohydrates_100g::DOUBLE / s.std6 END, CASE WHEN s.std7 = 0 THEN 0.0 ELSE sugars_100g::DOUBLE / s.std7 END, CASE WHEN s.std8 = 0 THEN 0.0 ELSE fiber_100g::DOUBLE / s.std8 END, CASE WHEN s.std9 = 0 THEN 0.0 ELSE proteins_100g::DOUBLE / s.std9 END, CASE WHEN s.std10 = 0 THEN 0.0 ELSE salt_100g::DOUBLE / s.std10 END, CASE WHEN s.std11 = 0 THEN 0.0 ELSE sodium_100g::DOUBLE / s.std11 END, CASE WHEN s.std12 = 0 THEN 0.0 ELSE calcium_100g::DOUBLE / s.std12 END, CASE WHEN s.std13 = 0 THEN 0.0 ELSE iron_100g::DOUBLE / s.std13 END, CASE WHEN s.std14 = 0 THEN 0.0 ELSE nutrition_score_fr_100g::DOUBLE / s.std14 END] AS scaled_features
FROM kept, s
