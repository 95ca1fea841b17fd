SELECT id::BIGINT AS page_id,
       body ->> '$.title' AS title,
       body ->> '$.description' AS description,
       try_cast(regexp_extract(body ->> '$.pageview', '^[0-9]{1,18}$') AS BIGINT) AS pageview,
       try_cast(regexp_extract(body ->> '$.editcount', '^[0-9]{1,18}$') AS BIGINT) AS editcount
FROM (SELECT split_part(line_text, chr(9), 1) AS id, line_text[length(id) + 2:] AS body
      FROM (SELECT DISTINCT line_text FROM stage_lines WHERE kind = 'features'))
WHERE regexp_full_match(id, '[0-9]{1,18}') AND json_valid(body) AND regexp_matches(body, '^\s*\{')
QUALIFY count(*) OVER (PARTITION BY page_id) = 1
