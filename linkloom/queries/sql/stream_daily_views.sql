SELECT page_id, view_date,
       sum(if(is_late, 0, view_count))::BIGINT AS pageview,
       sum(if(is_late, view_count, 0))::BIGINT AS late_views
FROM article_requests
GROUP BY page_id, view_date
