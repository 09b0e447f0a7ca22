-- The latest revision per code by edit time, then revision id.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM product_revisions ORDER BY rev_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, rev_id DESC) AS rn FROM r)
SELECT code, rev_id, edited_at, arrived_at, editor, product_name, categories_en, ingredients_text,
       energy_kj_100g, energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, trans_fat_100g, cholesterol_100g, carbohydrates_100g, sugars_100g, fiber_100g, proteins_100g, salt_100g, sodium_100g, calcium_100g, iron_100g, nutrition_score_fr_100g
FROM ranked WHERE rn = 1
