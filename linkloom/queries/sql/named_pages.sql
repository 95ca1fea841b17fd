SELECT replace(title, '_', ' ') AS normal_title, max(page_id) AS page_id
FROM wiki_pages
WHERE ns = 0 AND title <> ''
GROUP BY ALL
