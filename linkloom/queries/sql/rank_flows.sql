-- The share of its source's score that each edge carries. Every ranked page also sends itself a
-- share of nothing, which keeps the pages without in-links in each step.
SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
FROM link_graph
QUALIFY dst IN (SELECT src FROM link_graph)
UNION ALL
SELECT DISTINCT src, src, 0 FROM link_graph
