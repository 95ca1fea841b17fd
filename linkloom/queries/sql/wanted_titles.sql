SELECT title, count(*) AS n_links, count(DISTINCT from_id) AS n_sources
FROM (SELECT from_id, replace(title, '_', ' ') AS title FROM remove_redirect_sources)
WHERE title NOT IN (SELECT normal_title FROM named_pages)
GROUP BY title
