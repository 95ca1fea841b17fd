SELECT DISTINCT page_id, trim(replace(split_part(body, '|', 1), '_', ' '), ' ') AS category
FROM (SELECT page_id, unnest(regexp_extract_all(
                 wikitext, '\[\[(?i:Category|분류):([^\[\]\n]*)\]\]', 1)) AS body
      FROM articles)
WHERE category <> ''
