SELECT fields[1]::BIGINT AS page_id,
       fields[2]::DOUBLE AS score,
       coalesce(fields[3], '') AS links,
       len(regexp_extract_all(links, '[0-9]+'))::INT AS out_degree
FROM (SELECT DISTINCT string_split(line_text, chr(9)) AS fields
      FROM stage_lines WHERE kind = 'ranks')
WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
  AND regexp_full_match(fields[2], '([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(fields[2] AS DOUBLE))
  AND regexp_full_match(coalesce(fields[3], ''), '([0-9]{1,18}(,[0-9]{1,18})*)?')
QUALIFY count(*) OVER (PARTITION BY page_id) = 1
