WITH credited AS (
    SELECT coalesce(target_id, page_id) AS page_id, target_id IS NOT NULL AS redirected, view_count
    FROM requests
    JOIN named_pages USING (normal_title)
    LEFT JOIN resolve_redirect_chains ON from_id = page_id)
SELECT page_id,
       coalesce(sum(view_count) FILTER (NOT redirected), 0)::BIGINT AS direct_views,
       coalesce(sum(view_count) FILTER (redirected), 0)::BIGINT AS redirected_views
FROM articles LEFT JOIN credited USING (page_id)
GROUP BY page_id
