SELECT *, if(page_id IS NULL, 'missing_id', 'missing_title') AS reason
FROM (SELECT 'wiki_pages' AS source_table, page_id, title, ns FROM wiki_pages
      UNION ALL SELECT 'page_links', from_id, title, ns FROM page_links
      UNION ALL SELECT 'page_redirects', from_id, title, ns FROM page_redirects)
WHERE page_id IS NULL OR title IS NULL OR title = ''
