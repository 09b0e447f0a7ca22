-- Null, NaN, infinite, negative and over-100 counts and finite range per feature.
SELECT 0 AS pos, 'energy_kcal_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE energy_kcal_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(energy_kcal_100g)) AS nans,
       count(*) FILTER (WHERE isinf(energy_kcal_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(energy_kcal_100g) AND energy_kcal_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(energy_kcal_100g) AND energy_kcal_100g > 100) AS over_100,
       min(energy_kcal_100g::DOUBLE) FILTER (WHERE isfinite(energy_kcal_100g)) AS min,
       max(energy_kcal_100g::DOUBLE) FILTER (WHERE isfinite(energy_kcal_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 1 AS pos, 'energy_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE energy_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(energy_100g)) AS nans,
       count(*) FILTER (WHERE isinf(energy_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(energy_100g) AND energy_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(energy_100g) AND energy_100g > 100) AS over_100,
       min(energy_100g::DOUBLE) FILTER (WHERE isfinite(energy_100g)) AS min,
       max(energy_100g::DOUBLE) FILTER (WHERE isfinite(energy_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 2 AS pos, 'fat_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE fat_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(fat_100g)) AS nans,
       count(*) FILTER (WHERE isinf(fat_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(fat_100g) AND fat_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(fat_100g) AND fat_100g > 100) AS over_100,
       min(fat_100g::DOUBLE) FILTER (WHERE isfinite(fat_100g)) AS min,
       max(fat_100g::DOUBLE) FILTER (WHERE isfinite(fat_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 3 AS pos, 'saturated_fat_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE saturated_fat_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(saturated_fat_100g)) AS nans,
       count(*) FILTER (WHERE isinf(saturated_fat_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(saturated_fat_100g) AND saturated_fat_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(saturated_fat_100g) AND saturated_fat_100g > 100) AS over_100,
       min(saturated_fat_100g::DOUBLE) FILTER (WHERE isfinite(saturated_fat_100g)) AS min,
       max(saturated_fat_100g::DOUBLE) FILTER (WHERE isfinite(saturated_fat_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 4 AS pos, 'trans_fat_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE trans_fat_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(trans_fat_100g)) AS nans,
       count(*) FILTER (WHERE isinf(trans_fat_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(trans_fat_100g) AND trans_fat_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(trans_fat_100g) AND trans_fat_100g > 100) AS over_100,
       min(trans_fat_100g::DOUBLE) FILTER (WHERE isfinite(trans_fat_100g)) AS min,
       max(trans_fat_100g::DOUBLE) FILTER (WHERE isfinite(trans_fat_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 5 AS pos, 'cholesterol_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE cholesterol_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(cholesterol_100g)) AS nans,
       count(*) FILTER (WHERE isinf(cholesterol_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(cholesterol_100g) AND cholesterol_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(cholesterol_100g) AND cholesterol_100g > 100) AS over_100,
       min(cholesterol_100g::DOUBLE) FILTER (WHERE isfinite(cholesterol_100g)) AS min,
       max(cholesterol_100g::DOUBLE) FILTER (WHERE isfinite(cholesterol_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 6 AS pos, 'carbohydrates_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE carbohydrates_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(carbohydrates_100g)) AS nans,
       count(*) FILTER (WHERE isinf(carbohydrates_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(carbohydrates_100g) AND carbohydrates_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(carbohydrates_100g) AND carbohydrates_100g > 100) AS over_100,
       min(carbohydrates_100g::DOUBLE) FILTER (WHERE isfinite(carbohydrates_100g)) AS min,
       max(carbohydrates_100g::DOUBLE) FILTER (WHERE isfinite(carbohydrates_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 7 AS pos, 'sugars_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE sugars_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(sugars_100g)) AS nans,
       count(*) FILTER (WHERE isinf(sugars_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(sugars_100g) AND sugars_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(sugars_100g) AND sugars_100g > 100) AS over_100,
       min(sugars_100g::DOUBLE) FILTER (WHERE isfinite(sugars_100g)) AS min,
       max(sugars_100g::DOUBLE) FILTER (WHERE isfinite(sugars_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 8 AS pos, 'fiber_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE fiber_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(fiber_100g)) AS nans,
       count(*) FILTER (WHERE isinf(fiber_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(fiber_100g) AND fiber_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(fiber_100g) AND fiber_100g > 100) AS over_100,
       min(fiber_100g::DOUBLE) FILTER (WHERE isfinite(fiber_100g)) AS min,
       max(fiber_100g::DOUBLE) FILTER (WHERE isfinite(fiber_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 9 AS pos, 'proteins_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE proteins_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(proteins_100g)) AS nans,
       count(*) FILTER (WHERE isinf(proteins_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(proteins_100g) AND proteins_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(proteins_100g) AND proteins_100g > 100) AS over_100,
       min(proteins_100g::DOUBLE) FILTER (WHERE isfinite(proteins_100g)) AS min,
       max(proteins_100g::DOUBLE) FILTER (WHERE isfinite(proteins_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 10 AS pos, 'salt_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE salt_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(salt_100g)) AS nans,
       count(*) FILTER (WHERE isinf(salt_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(salt_100g) AND salt_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(salt_100g) AND salt_100g > 100) AS over_100,
       min(salt_100g::DOUBLE) FILTER (WHERE isfinite(salt_100g)) AS min,
       max(salt_100g::DOUBLE) FILTER (WHERE isfinite(salt_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 11 AS pos, 'sodium_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE sodium_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(sodium_100g)) AS nans,
       count(*) FILTER (WHERE isinf(sodium_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(sodium_100g) AND sodium_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(sodium_100g) AND sodium_100g > 100) AS over_100,
       min(sodium_100g::DOUBLE) FILTER (WHERE isfinite(sodium_100g)) AS min,
       max(sodium_100g::DOUBLE) FILTER (WHERE isfinite(sodium_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 12 AS pos, 'calcium_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE calcium_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(calcium_100g)) AS nans,
       count(*) FILTER (WHERE isinf(calcium_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(calcium_100g) AND calcium_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(calcium_100g) AND calcium_100g > 100) AS over_100,
       min(calcium_100g::DOUBLE) FILTER (WHERE isfinite(calcium_100g)) AS min,
       max(calcium_100g::DOUBLE) FILTER (WHERE isfinite(calcium_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 13 AS pos, 'iron_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE iron_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(iron_100g)) AS nans,
       count(*) FILTER (WHERE isinf(iron_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(iron_100g) AND iron_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(iron_100g) AND iron_100g > 100) AS over_100,
       min(iron_100g::DOUBLE) FILTER (WHERE isfinite(iron_100g)) AS min,
       max(iron_100g::DOUBLE) FILTER (WHERE isfinite(iron_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
UNION ALL
SELECT 14 AS pos, 'nutrition_score_fr_100g' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE nutrition_score_fr_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(nutrition_score_fr_100g)) AS nans,
       count(*) FILTER (WHERE isinf(nutrition_score_fr_100g)) AS infinite,
       count(*) FILTER (WHERE isfinite(nutrition_score_fr_100g) AND nutrition_score_fr_100g < 0) AS negative,
       count(*) FILTER (WHERE isfinite(nutrition_score_fr_100g) AND nutrition_score_fr_100g > 100) AS over_100,
       min(nutrition_score_fr_100g::DOUBLE) FILTER (WHERE isfinite(nutrition_score_fr_100g)) AS min,
       max(nutrition_score_fr_100g::DOUBLE) FILTER (WHERE isfinite(nutrition_score_fr_100g)) AS max,
       (SELECT count(*) FROM food WHERE (code IS NOT NULL AND product_name IS NOT NULL AND categories_en IS NOT NULL AND energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g) AND energy_100g IS NOT NULL AND NOT isnan(energy_100g) AND fat_100g IS NOT NULL AND NOT isnan(fat_100g) AND saturated_fat_100g IS NOT NULL AND NOT isnan(saturated_fat_100g) AND trans_fat_100g IS NOT NULL AND NOT isnan(trans_fat_100g) AND cholesterol_100g IS NOT NULL AND NOT isnan(cholesterol_100g) AND carbohydrates_100g IS NOT NULL AND NOT isnan(carbohydrates_100g) AND sugars_100g IS NOT NULL AND NOT isnan(sugars_100g) AND fiber_100g IS NOT NULL AND NOT isnan(fiber_100g) AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g) AND salt_100g IS NOT NULL AND NOT isnan(salt_100g) AND sodium_100g IS NOT NULL AND NOT isnan(sodium_100g) AND calcium_100g IS NOT NULL AND NOT isnan(calcium_100g) AND iron_100g IS NOT NULL AND NOT isnan(iron_100g) AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g))) AS complete_rows
FROM food
