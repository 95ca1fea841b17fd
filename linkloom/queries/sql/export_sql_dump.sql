WITH inserts AS (
    SELECT regexp_extract(line_text, '^INSERT INTO `(\w+)`', 1) AS source_table,
           regexp_extract(line_text, '(?s)^([^(]*\(([^)'']|''([^''\\]|\\.)*'')*\))*') AS complete
    FROM dump_sql
    WHERE regexp_matches(line_text, '^INSERT INTO `(pagelinks|redirect)` VALUES')),
tuples AS (
    SELECT source_table,
           regexp_extract_all(tuple || ',', '(?s)(([^,'']|''([^''\\]|\\.)*'')*),', 1) AS fields
    FROM (SELECT source_table, unnest(regexp_extract_all(
                     complete, '(?s)\((([^)'']|''([^''\\]|\\.)*'')*)\)', 1)) AS tuple
          FROM inserts))
SELECT source_table,
       try_cast(regexp_extract(fields[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS from_id,
       if(starts_with(trim(fields[3]), ''''),
          coalesce(array_to_string(list_transform(
              regexp_extract_all(trim(fields[3])[2:-2], '(?s)\\.|[^\\]+'),
              lambda piece: CASE WHEN piece = '\n' THEN chr(10) WHEN piece = '\r' THEN chr(13)
                                 WHEN piece = '\t' THEN chr(9) WHEN piece[1] = '\' THEN piece[2:]
                                 ELSE piece END), ''), ''),
          nullif(nullif(trim(fields[3]), 'NULL'), '')) AS title,
       try_cast(regexp_extract(fields[2], '^ *([+-]?[0-9]+) *$', 1) AS INT) AS ns
FROM tuples
