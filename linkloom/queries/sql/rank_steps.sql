WITH RECURSIVE steps AS (
    SELECT DISTINCT 0 AS step, src AS page_id, 1::DOUBLE AS score FROM link_graph
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN rank_flows ON src = page_id
    WHERE step < 10
    GROUP BY step, dst)
SELECT *, abs(score / lag(score) OVER (PARTITION BY page_id ORDER BY step) - 1) AS change FROM steps
