SELECT page_id,
       regexp_replace(title, emoji, '', 'g') AS title,
       regexp_replace(description, emoji, '', 'g') AS description,
       coalesce(score, 0) AS score,
       length(regexp_replace(f.description, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::DOUBLE
           AS descriptionsize,
       coalesce(pageview, 0)::DOUBLE AS pageview,
       coalesce(editcount, 0)::DOUBLE AS editcount
FROM (SELECT *, '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}\x{20E3}]' AS emoji
      FROM read_saved_features) f
LEFT JOIN read_rank_state USING (page_id)
WHERE f.title IS NOT NULL AND f.description IS NOT NULL
