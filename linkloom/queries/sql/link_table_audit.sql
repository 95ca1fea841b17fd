WITH sides AS (
    SELECT src AS page_id,
           coalesce(in_text, false) AS in_text, coalesce(in_table, false) AS in_table
    FROM (SELECT DISTINCT src, dst, true AS in_text FROM written_links)
    FULL JOIN (SELECT DISTINCT src, dst, true AS in_table FROM link_graph) USING (src, dst))
SELECT page_id,
       count(*) FILTER (in_text AND in_table) AS in_both,
       count(*) FILTER (in_text AND NOT in_table) AS only_in_text,
       count(*) FILTER (in_table AND NOT in_text) AS only_in_table
FROM articles LEFT JOIN sides USING (page_id)
GROUP BY page_id
