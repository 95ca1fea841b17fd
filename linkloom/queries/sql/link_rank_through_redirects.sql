WITH RECURSIVE edges AS (
    SELECT l.from_id AS src, coalesce(target_id, page_id) AS dst
    FROM remove_redirect_sources l
    JOIN named_pages ON normal_title = replace(title, '_', ' ')
    LEFT JOIN resolve_redirect_chains c ON c.from_id = page_id
    WHERE status IS NULL OR status = 'resolved'),
flows AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM edges QUALIFY dst IN (SELECT src FROM edges)
    UNION ALL
    SELECT DISTINCT src, src, 0 FROM edges),
steps AS (
    SELECT DISTINCT 0 AS step, src AS page_id, 1::DOUBLE AS score FROM edges
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN flows ON src = page_id
    WHERE step < 10
    GROUP BY step, dst)
SELECT page_id, score FROM steps WHERE step = 10
