SELECT page_id, score FROM rank_steps WHERE step = 10
