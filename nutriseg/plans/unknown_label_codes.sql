-- Distinct run labels whose code has no product row.
SELECT DISTINCT run_id, code, prediction FROM label_updates l
WHERE NOT EXISTS (SELECT 1 FROM food f WHERE f.code = l.code)
