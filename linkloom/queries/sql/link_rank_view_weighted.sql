WITH RECURSIVE weights AS (
    SELECT src AS page_id, ln(1 + coalesce(sum(view_count) FILTER (view_count > 0), 0)) AS weight
    FROM (SELECT DISTINCT src FROM link_graph) LEFT JOIN article_requests r ON r.page_id = src
    GROUP BY src),
bases AS (
    SELECT page_id, coalesce(weight / nullif(avg(weight) OVER (), 0), 1) AS base FROM weights),
steps AS (
    SELECT 0 AS step, page_id, base AS score FROM bases
    UNION ALL
    SELECT step + 1, dst, 0.15 * base + 0.85 * sum(score * share)
    FROM steps JOIN rank_flows ON src = steps.page_id JOIN bases ON bases.page_id = dst
    WHERE step < 10
    GROUP BY step, dst, base)
SELECT page_id, score FROM steps WHERE step = 10
