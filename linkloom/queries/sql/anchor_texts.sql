SELECT dst AS page_id, anchor, count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM written_links
GROUP BY dst, anchor
