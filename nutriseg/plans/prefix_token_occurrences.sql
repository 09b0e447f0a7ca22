-- Every occurrence of a token starting with 'a'.
WITH tokens AS (
  SELECT unnest(string_split(ingredients_text, ' ')) AS word
  FROM food WHERE ingredients_text IS NOT NULL
)
SELECT word, 1 AS n FROM tokens WHERE starts_with(word, 'a')
