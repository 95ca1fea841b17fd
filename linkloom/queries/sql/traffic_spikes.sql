SELECT d.page_id, d.view_date, d.pageview, coalesce(sum(e.pageview), 0)::BIGINT AS previous_week
FROM daily_views d
LEFT JOIN daily_views e ON e.page_id = d.page_id AND d.view_date - e.view_date BETWEEN 1 AND 7
WHERE d.view_date - (SELECT make_timestamp(epoch_us(min(hour_start)))::DATE FROM pagecounts) >= 7
GROUP BY d.page_id, d.view_date, d.pageview
HAVING d.pageview >= 100 AND 7 * d.pageview >= 5 * previous_week
