WITH RECURSIVE words AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(title || ' ' || description, '[\x{AC00}-\x{D7A3}]+')) AS word
          FROM publish_search_documents)
    GROUP BY word
), splits AS (
    SELECT word, occurrences, word AS rest, []::VARCHAR[] AS parts, 0::DOUBLE AS total FROM words
    UNION ALL
    SELECT cut.word, cut.occurrences, rest[n + 1:], list_append(parts, part.word),
           total + ln(part.occurrences)
    FROM (SELECT *, unnest(range(1, length(rest) + 1)) AS n FROM splits) cut
    JOIN words part ON part.word = rest[:n]
)
SELECT word, occurrences, array_to_string(splits.parts, ' ') AS parts, len(splits.parts)::INT AS n_parts
FROM splits WHERE rest = ''
QUALIFY row_number() OVER (
    PARTITION BY word
    ORDER BY round(total / len(splits.parts), 9) DESC, len(splits.parts),
             [length(part) FOR part IN splits.parts] DESC) = 1
