SELECT rev_id, coalesce(sum(view_count), 0)::BIGINT AS views_after
FROM distinct_edits
LEFT JOIN (SELECT normal_title, hour_start, sum(view_count) AS view_count
           FROM requests GROUP BY ALL)
       ON normal_title = title AND hour_start >= edited_at
      AND epoch_us(hour_start) < epoch_us(edited_at) + 86400000000
GROUP BY rev_id
