WITH gaps AS (
    SELECT *, epoch_us(edited_at) - lag(epoch_us(edited_at))
                  OVER (PARTITION BY title ORDER BY edited_at, rev_id) AS gap
    FROM distinct_edits),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000000::BIGINT)
                  OVER (PARTITION BY title ORDER BY edited_at, rev_id) AS burst
    FROM gaps)
SELECT title, min(edited_at) AS started_at, max(edited_at) AS ended_at, count(*) AS n_edits
FROM numbered
GROUP BY title, burst
