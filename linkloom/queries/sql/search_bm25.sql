WITH lengths AS (
    SELECT page_id, blended, count(*) OVER () AS n,
           coalesce(sum(tf), 0) / avg(coalesce(sum(tf), 0)) OVER () AS relative_length
    FROM blended_score LEFT JOIN term_index USING (page_id)
    GROUP BY page_id, blended),
frequencies AS (SELECT term, count(*) AS df FROM term_index GROUP BY term)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id
                          ORDER BY round(relevance, 9) DESC, page_id)::INT AS place,
       page_id, relevance
FROM (SELECT query_id, page_id,
             blended * sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                           / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS relevance
      FROM term_matches JOIN lengths USING (page_id) JOIN frequencies USING (term)
      GROUP BY query_id, page_id, blended)
QUALIFY place <= 10
