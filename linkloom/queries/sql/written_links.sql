WITH bodies AS (
    SELECT page_id AS src, unnest(regexp_extract_all(wikitext, '\[\[([^\[\]\n]*)\]\]', 1)) AS body
    FROM articles)
SELECT src, page_id AS dst,
       coalesce(nullif(trim(regexp_extract(body, '(?s)\|(.*)', 1), ' '), ''), normal_title)
           AS anchor
FROM bodies
JOIN title_owners ON normal_title = trim(replace(regexp_extract(body, '^[^|#]*'), '_', ' '), ' ')
