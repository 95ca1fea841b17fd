SELECT DISTINCT from_id FROM page_redirects WHERE ns = 0 AND from_id IS NOT NULL
