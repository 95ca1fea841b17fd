SELECT row_number() OVER (ORDER BY
           round(greatest(o.score, n.score) / least(o.score, n.score), 9) DESC, page_id
       )::INT AS place,
       page_id, title, o.score AS old_score, n.score AS new_score
FROM articles JOIN read_rank_state o USING (page_id) JOIN link_rank n USING (page_id)
WHERE o.score > 0
QUALIFY place <= 100
