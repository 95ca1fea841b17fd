SELECT page_id, title, replace(title, '_', ' ') AS normal_title, wikitext
FROM wiki_pages
WHERE ns = 0 AND title <> '' AND page_id NOT IN (SELECT from_id FROM redirect_ids)
