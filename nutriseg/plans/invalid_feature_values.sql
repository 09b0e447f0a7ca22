-- Feature values that are NaN, infinite or negative.
WITH long AS (
  UNPIVOT (SELECT code, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g FROM food)
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g INTO NAME feature VALUE x
)
SELECT code, feature,
       CASE WHEN isnan(x) THEN 'nan' WHEN isinf(x) THEN 'infinite' ELSE 'negative' END AS kind,
       x::DOUBLE AS value
FROM long
WHERE isnan(x) OR isinf(x) OR x < 0
