SELECT view_date,
       row_number() OVER (PARTITION BY view_date ORDER BY pageview DESC, page_id)::INT AS place,
       page_id, title, pageview
FROM daily_views JOIN articles USING (page_id)
WHERE pageview > 0
QUALIFY place <= 10
