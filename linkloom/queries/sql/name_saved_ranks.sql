SELECT title, page_id, score FROM read_rank_state JOIN articles USING (page_id)
