SELECT 'pages' AS stage, count(*) AS n_rows FROM wiki_pages
UNION ALL SELECT 'links', count(*) FROM page_links
UNION ALL SELECT 'redirects', count(*) FROM page_redirects
UNION ALL SELECT 'main_pages', count(*) FROM wiki_pages WHERE ns = 0
UNION ALL SELECT 'main_links', count(*) FROM page_links WHERE ns = 0
UNION ALL SELECT 'main_redirects', count(*) FROM page_redirects WHERE ns = 0
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'kept_links', count(*) FROM remove_redirect_sources
UNION ALL SELECT 'edges', count(*) FROM link_graph
UNION ALL SELECT 'ranked_pages', count(DISTINCT src) FROM link_graph
