WITH batch AS (
    SELECT replace(title, '_', ' ') AS title, sum(pageview)::BIGINT AS views
    FROM sum_page_views GROUP BY 1)
SELECT title, coalesce(s.pageview, 0) + coalesce(views, 0) AS pageview, coalesce(views, 0) AS added,
       CASE WHEN s.pageview IS NULL THEN 'inserted' WHEN views IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM stream_view_totals s FULL JOIN batch USING (title)
