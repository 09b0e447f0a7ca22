-- Lines, accepted lines and distinct line texts per code (text before the first tab).
WITH cols AS (
  SELECT column_name AS name, ordinal_position AS pos, data_type
  FROM information_schema.columns
  WHERE table_name = 'food' AND column_name <> 'prediction'
),
width AS (SELECT count(*) AS w FROM cols),
lines AS (
  SELECT chunk_id, line_no, line, string_split(line, chr(9)) AS f
  FROM food_export WHERE line_no > 0
),
bad AS (
  SELECT l.chunk_id, l.line_no, min(c.pos) AS pos
  FROM lines l JOIN cols c ON c.data_type = 'FLOAT', width
  WHERE len(l.f) = width.w AND l.f[1] <> ''
    AND l.f[c.pos] <> '' AND NOT regexp_full_match(l.f[c.pos], '^[ \t\n\x0B\f\r]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\x0B\f\r]*$')
  GROUP BY l.chunk_id, l.line_no
),
classified AS (
  SELECT l.*, len(l.f) AS fields,
         CASE WHEN len(l.f) <> width.w THEN 'field_count'
              WHEN l.f[1] = '' THEN 'empty_code'
              WHEN b.pos IS NOT NULL THEN 'bad_number' END AS reason,
         c.name AS bad_column
  FROM lines l CROSS JOIN width
  LEFT JOIN bad b USING (chunk_id, line_no)
  LEFT JOIN cols c ON c.pos = b.pos
)
SELECT f[1] AS code, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(DISTINCT line) AS distinct_lines
FROM classified GROUP BY f[1]
