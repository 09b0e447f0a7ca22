-- Token occurrences per exact category text.
WITH tokens AS (
  SELECT categories_en, unnest(string_split(ingredients_text, ' ')) AS word
  FROM food WHERE ingredients_text IS NOT NULL AND categories_en IS NOT NULL
)
SELECT categories_en, word, count(*) AS n FROM tokens GROUP BY categories_en, word
