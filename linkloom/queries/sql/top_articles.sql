SELECT row_number() OVER (ORDER BY round(score, 9) DESC, page_id)::INT AS place,
       title, page_id, score
FROM link_rank JOIN articles USING (page_id)
QUALIFY place <= 20
