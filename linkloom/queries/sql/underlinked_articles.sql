SELECT row_number() OVER (ORDER BY
           round(pageview / greatest(coalesce(r.score, 0), 0.15), 3) DESC, page_id)::INT AS place,
       page_id, pageview, coalesce(r.score, 0) AS score
FROM (SELECT page_id, sum(view_count)::BIGINT AS pageview FROM article_requests GROUP BY page_id)
LEFT JOIN link_rank r USING (page_id)
WHERE pageview > 0
QUALIFY place <= 100
