-- Data lines occurring more than once, with copies and first position.
SELECT line, count(*) AS copies,
       first(chunk_id ORDER BY chunk_id, line_no) AS first_chunk_id,
       first(line_no ORDER BY chunk_id, line_no) AS first_line_no
FROM food_export WHERE line_no > 0
GROUP BY line HAVING count(*) > 1
