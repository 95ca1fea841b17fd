SELECT query_id,
       row_number() OVER (PARTITION BY query_id
                          ORDER BY round(relevance, 9) DESC, page_id)::INT AS place,
       page_id, relevance
FROM (SELECT query_id, page_id, blended * sum(ln(1 + tf)) AS relevance
      FROM term_matches JOIN blended_score USING (page_id)
      GROUP BY query_id, page_id, blended)
QUALIFY place <= 10
