-- Count, mean and sample std of each feature's finite values over distinct revisions.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM product_revisions ORDER BY rev_id),
long AS (
  UNPIVOT (SELECT rev_id, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g FROM r) ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g INTO NAME feature VALUE x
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
)
SELECT p.pos::INT AS pos, p.feature,
       count(l.x) AS n, avg(l.x::DOUBLE) AS mean, stddev_samp(l.x::DOUBLE) AS std
FROM feature_pos p LEFT JOIN long l ON l.feature = p.feature AND isfinite(l.x)
GROUP BY p.pos, p.feature
