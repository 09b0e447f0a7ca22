-- Per code: revisions, revisions changing any feature from the previous one, and the last change.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM product_revisions ORDER BY rev_id),
m AS (
  SELECT code, edited_at,
         row_number() OVER w > 1 AND (energy_kcal_100g IS DISTINCT FROM lag(energy_kcal_100g) OVER w OR energy_100g IS DISTINCT FROM lag(energy_100g) OVER w OR fat_100g IS DISTINCT FROM lag(fat_100g) OVER w OR saturated_fat_100g IS DISTINCT FROM lag(saturated_fat_100g) OVER w OR trans_fat_100g IS DISTINCT FROM lag(trans_fat_100g) OVER w OR cholesterol_100g IS DISTINCT FROM lag(cholesterol_100g) OVER w OR carbohydrates_100g IS DISTINCT FROM lag(carbohydrates_100g) OVER w OR sugars_100g IS DISTINCT FROM lag(sugars_100g) OVER w OR fiber_100g IS DISTINCT FROM lag(fiber_100g) OVER w OR proteins_100g IS DISTINCT FROM lag(proteins_100g) OVER w OR salt_100g IS DISTINCT FROM lag(salt_100g) OVER w OR sodium_100g IS DISTINCT FROM lag(sodium_100g) OVER w OR calcium_100g IS DISTINCT FROM lag(calcium_100g) OVER w OR iron_100g IS DISTINCT FROM lag(iron_100g) OVER w OR nutrition_score_fr_100g IS DISTINCT FROM lag(nutrition_score_fr_100g) OVER w) AS changed
  FROM r
  WINDOW w AS (PARTITION BY code ORDER BY edited_at, rev_id)
)
SELECT code, count(*) AS revisions, count(*) FILTER (WHERE changed) AS changes,
       max(edited_at) FILTER (WHERE changed) AS last_change
FROM m GROUP BY code
