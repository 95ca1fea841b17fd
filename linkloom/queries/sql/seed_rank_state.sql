SELECT src AS page_id, 1::DOUBLE AS score, string_agg(dst::VARCHAR, ',' ORDER BY dst) AS links
FROM link_graph
GROUP BY src
