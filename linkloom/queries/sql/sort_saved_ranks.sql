SELECT row_number() OVER (ORDER BY score DESC, page_id) AS place, page_id, score
FROM read_rank_state
