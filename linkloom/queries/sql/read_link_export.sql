SELECT CASE WHEN from_id IS NULL THEN 'bad_id' WHEN title IS NULL THEN 'bad_title'
            WHEN ns IS NULL THEN 'bad_ns' ELSE 'ok' END AS status, *
FROM (SELECT try_cast(regexp_extract(fields[1], '^[0-9]{1,18}$') AS BIGINT) AS from_id,
             nullif(fields[2], '') AS title,
             try_cast(regexp_extract(fields[3], '^-?[0-9]{1,9}$') AS INT) AS ns
      FROM (SELECT string_split(line_text, chr(9)) AS fields
            FROM export_lines WHERE kind = 'links'))
