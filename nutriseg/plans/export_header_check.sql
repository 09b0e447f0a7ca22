-- Each chunk's header against the product table's column names, and its data line count.
WITH names AS (
  SELECT list(column_name ORDER BY ordinal_position) AS expected
  FROM information_schema.columns
  WHERE table_name = 'food' AND column_name <> 'prediction'
),
chunks AS (
  SELECT chunk_id, max(CASE WHEN line_no = 0 THEN line END) AS header,
         count(*) FILTER (WHERE line_no > 0) AS data_lines
  FROM food_export GROUP BY chunk_id
),
cmp AS (
  SELECT c.chunk_id, c.data_lines, c.header, string_split(c.header, chr(9)) AS h, n.expected
  FROM chunks c, names n
),
pos AS (
  SELECT *, list_position(
           list_transform(generate_series(1, greatest(len(h), len(expected))),
                          lambda i: h[i] IS NOT DISTINCT FROM expected[i]), false) AS p
  FROM cmp
)
SELECT chunk_id,
       CASE WHEN header IS NULL THEN false ELSE p IS NULL OR p = 0 END AS ok,
       (CASE WHEN header IS NULL THEN 1 WHEN p = 0 THEN NULL ELSE p END)::INT AS mismatch,
       data_lines
FROM pos
