SELECT from_id, title
FROM page_links
WHERE ns = 0 AND title <> '' AND from_id IS NOT NULL
  AND from_id NOT IN (SELECT from_id FROM redirect_ids)
