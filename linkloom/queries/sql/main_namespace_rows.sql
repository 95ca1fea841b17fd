SELECT 'page_links' AS source_table, from_id, title FROM page_links WHERE ns = 0
UNION ALL
SELECT 'page_redirects', from_id, title FROM page_redirects WHERE ns = 0
