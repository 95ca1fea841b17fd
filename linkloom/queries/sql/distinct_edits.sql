SELECT DISTINCT rev_id, replace(title, '_', ' ') AS title, edited_at
FROM page_revisions
WHERE title <> ''
