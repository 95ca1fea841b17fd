WITH gains AS (
    SELECT query_id, page_id, avg(grade) AS gain,
           row_number() OVER (PARTITION BY query_id ORDER BY avg(grade) DESC) AS ideal_place
    FROM search_judgments
    WHERE query_id IS NOT NULL AND page_id IS NOT NULL AND grade BETWEEN 0 AND 3
    GROUP BY query_id, page_id),
ideals AS (
    SELECT query_id, sum(gain / log2(ideal_place + 1)) AS ideal
    FROM gains WHERE ideal_place <= 10 GROUP BY query_id)
SELECT query_id, count(place)::INT AS hits, count(gain)::INT AS judged_hits,
       coalesce(sum(gain / log2(place + 1)), 0) / nullif(ideal, 0) AS ndcg
FROM search_queries
LEFT JOIN search_top_k USING (query_id)
LEFT JOIN gains USING (query_id, page_id)
LEFT JOIN ideals USING (query_id)
GROUP BY query_id, ideal
