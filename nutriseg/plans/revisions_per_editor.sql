-- Revisions, distinct codes and first and last edit per editor.
SELECT editor, count(DISTINCT rev_id) AS revisions, count(DISTINCT code) AS codes,
       min(edited_at) AS first_edit, max(edited_at) AS last_edit
FROM product_revisions GROUP BY editor
