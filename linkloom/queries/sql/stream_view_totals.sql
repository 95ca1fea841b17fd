SELECT normal_title AS title, sum(view_count)::BIGINT AS pageview, max(hour_start) AS last_hour
FROM requests
GROUP BY normal_title
