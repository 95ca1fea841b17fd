WITH RECURSIVE steps AS (
    SELECT DISTINCT 0 AS step, src AS page_id, greatest(coalesce(score, 1), 0.15) AS score
    FROM link_graph LEFT JOIN read_rank_state saved ON saved.page_id = src
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN rank_flows ON src = page_id
    WHERE step < 10
    GROUP BY step, dst),
stops AS (
    SELECT later.step
    FROM steps earlier
    JOIN steps later ON later.page_id = earlier.page_id AND later.step = earlier.step + 1
    GROUP BY later.step
    HAVING max(abs(later.score - earlier.score) / earlier.score) < 0.10 OR later.step = 10)
SELECT page_id, score, step AS iterations FROM steps WHERE step = (SELECT min(step) FROM stops)
