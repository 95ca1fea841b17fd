SELECT normal_title, max(page_id) AS page_id FROM articles GROUP BY normal_title
