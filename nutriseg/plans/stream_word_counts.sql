-- Token counts of the ingredient texts of distinct revisions.
WITH r AS (SELECT DISTINCT ON (rev_id) * FROM product_revisions ORDER BY rev_id),
tokens AS (SELECT unnest(string_split(ingredients_text, ' ')) AS word FROM r WHERE ingredients_text IS NOT NULL)
SELECT word, count(*) AS n FROM tokens GROUP BY word
