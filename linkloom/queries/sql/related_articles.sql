WITH linkers AS (SELECT dst, count(*) AS n FROM simple_edges GROUP BY dst),
partners AS (
    SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS shared
    FROM simple_edges a JOIN simple_edges b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY ALL)
SELECT page_id,
       row_number() OVER (PARTITION BY page_id
                          ORDER BY shared / (a.n + b.n - shared) DESC, related_id)::INT AS place,
       related_id, shared, shared / (a.n + b.n - shared) AS similarity
FROM partners JOIN linkers a ON a.dst = page_id JOIN linkers b ON b.dst = related_id
QUALIFY place <= 5
