SELECT fields[2] AS title, sum(fields[3]::BIGINT)::BIGINT AS pageview
FROM (SELECT string_split(line_text, ' ') AS fields FROM export_lines WHERE kind = 'traffic')
WHERE fields[2] <> '' AND regexp_full_match(fields[3], '[0-9]{1,18}')
GROUP BY ALL
