SELECT page_id, title FROM articles
