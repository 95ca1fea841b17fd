WITH lines AS (
    SELECT page_id, rtrim(unnest(string_split(wikitext, chr(10))), ' ') AS line,
           generate_subscripts(string_split(wikitext, chr(10)), 1) AS line_number
    FROM wiki_pages WHERE ns = 0),
levelled AS (
    SELECT *, least(length(regexp_extract(line, '^=+')),
                    length(regexp_extract(line, '=+$')), 6)::INT AS level
    FROM lines WHERE line LIKE '=%=' AND trim(line, '=') <> ''),
so_far AS (
    SELECT *, string_agg(level::VARCHAR, '') OVER (PARTITION BY page_id ORDER BY line_number) levels
    FROM levelled)
SELECT page_id, length(levels)::INT AS place, level,
       coalesce(array_to_string(list_transform(range(2, level + 1), lambda k: greatest(1, len(
           regexp_extract_all(regexp_extract(levels, '[' || k || '-6]*$'), k::VARCHAR))) || '.'),
           ''), '') AS number,
       trim(line[level + 1:length(line) - level], ' ') AS heading
FROM so_far
