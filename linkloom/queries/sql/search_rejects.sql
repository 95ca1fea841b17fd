SELECT page_id, score,
       CASE WHEN title IS NULL OR description IS NULL THEN 'missing_description'
            WHEN pageview IS NULL OR editcount IS NULL THEN 'missing_count' END AS reason
FROM read_saved_features FULL JOIN read_rank_state USING (page_id)
WHERE reason IS NOT NULL
