WITH RECURSIVE flows AS (
    SELECT src, dst, 1 / out_degree AS share
    FROM rank_contributions WHERE dst IN (SELECT page_id FROM read_rank_state)
    UNION ALL
    SELECT page_id, page_id, 0 FROM read_rank_state),
steps AS (
    SELECT 5 AS step, page_id, score FROM read_rank_state
    UNION ALL
    SELECT step + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM steps JOIN flows ON src = page_id
    WHERE step < 10
    GROUP BY step, dst)
SELECT page_id, steps.score, links FROM steps JOIN read_rank_state USING (page_id) WHERE step = 10
