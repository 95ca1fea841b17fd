WITH RECURSIVE flows AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM link_graph WHERE src IN (SELECT page_id FROM articles)
    UNION ALL
    SELECT page_id, page_id, 0 FROM articles),
steps AS (
    SELECT 0 AS step, page_id, 1 / count(*) OVER () AS score FROM articles
    UNION ALL
    -- What arrives nowhere is the score of the dead ends.
    SELECT step + 1, dst, 0.85 * arrived + (1 - 0.85 * sum(arrived) OVER ()) / count(*) OVER ()
    FROM (SELECT step, dst, sum(score * share) AS arrived
          FROM steps JOIN flows ON src = page_id WHERE step < 10 GROUP BY step, dst))
SELECT page_id, score FROM steps WHERE step = 10
