SELECT * FROM publish_search_documents WHERE page_id NOT IN (SELECT page_id FROM search_rejects)
