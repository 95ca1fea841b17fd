SELECT a.page_id, a.title, normal_title, o.page_id AS winner_id
FROM articles a
JOIN title_owners o USING (normal_title)
WHERE a.page_id <> o.page_id
