SELECT page_id, view_date, sum(view_count)::BIGINT AS pageview FROM article_requests GROUP BY ALL
