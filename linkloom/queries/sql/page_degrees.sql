WITH incoming AS (
    SELECT dst AS page_id, count(*) AS links, count(DISTINCT src) FILTER (src <> dst) AS pages
    FROM link_graph GROUP BY dst),
outgoing AS (SELECT src AS page_id, count(*) AS links FROM link_graph GROUP BY src)
SELECT page_id, coalesce(i.links, 0) AS in_links, coalesce(o.links, 0) AS out_links,
       coalesce(pages, 0) AS linking_pages,
       linking_pages = 0 AS is_orphan, out_links = 0 AS is_dead_end
FROM articles LEFT JOIN incoming i USING (page_id) LEFT JOIN outgoing o USING (page_id)
