SELECT replace(title, '_', ' ') AS normal_title,
       coalesce(view_count, 0) AS view_count,
       hour_start,
       make_timestamp(epoch_us(hour_start))::DATE AS view_date,
       epoch_us(loaded_at) - epoch_us(hour_start) > 86400000000 AS is_late
FROM pagecounts
WHERE title <> ''
