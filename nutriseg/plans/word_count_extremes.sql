-- Least and most frequent (n, word) pairs and the total token count.
WITH tokens AS (
  SELECT unnest(string_split(ingredients_text, ' ')) AS word
  FROM food WHERE ingredients_text IS NOT NULL
),
c AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT first(n ORDER BY n, word) AS least_n, first(word ORDER BY n, word) AS least_word,
       first(n ORDER BY n DESC, word DESC) AS most_n, first(word ORDER BY n DESC, word DESC) AS most_word,
       coalesce(sum(n), 0)::BIGINT AS total
FROM c
