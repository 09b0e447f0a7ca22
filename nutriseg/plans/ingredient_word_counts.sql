-- Occurrences of every token of the ingredient texts split at single spaces.
WITH tokens AS (
  SELECT unnest(string_split(ingredients_text, ' ')) AS word
  FROM food WHERE ingredients_text IS NOT NULL
)
SELECT word, count(*) AS n FROM tokens GROUP BY word
