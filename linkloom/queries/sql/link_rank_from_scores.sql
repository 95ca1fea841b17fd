WITH RECURSIVE shares AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM link_graph),
flows AS (
    SELECT * FROM shares WHERE dst IN (SELECT page_id FROM read_rank_state)
    UNION ALL
    SELECT page_id, page_id, 0 FROM read_rank_state),
steps AS (
    SELECT 0 AS step, page_id, score FROM read_rank_state
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN flows ON src = page_id
    WHERE step < 10
    GROUP BY step, dst)
SELECT row_number() OVER (ORDER BY round(score, 9), page_id) AS place, page_id, score
FROM steps WHERE step = 10
