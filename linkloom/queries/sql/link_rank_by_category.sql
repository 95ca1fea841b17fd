WITH RECURSIVE largest AS (
    SELECT category FROM category_members GROUP BY ALL ORDER BY count(*) DESC, category LIMIT 5),
pages AS (
    SELECT unnest((SELECT list(category) FROM largest)) AS category, src AS page_id
    FROM (SELECT DISTINCT src FROM link_graph)),
bases AS (
    SELECT category, page_id, (m.page_id IS NOT NULL)::DOUBLE AS base
    FROM pages LEFT JOIN category_members m USING (category, page_id)),
steps AS (
    SELECT 0 AS step, category, page_id, base AS score FROM bases
    UNION ALL
    SELECT step + 1, s.category, dst, 0.15 * base + 0.85 * sum(score * share)
    FROM steps s
    JOIN rank_flows ON src = s.page_id
    JOIN bases b ON b.page_id = dst AND b.category = s.category
    WHERE step < 10
    GROUP BY step, s.category, dst, base)
SELECT category, page_id, score FROM steps WHERE step = 10
