-- Odd steps hold authorities and even ones hub values.
WITH RECURSIVE turns AS (
    SELECT 0 AS parity, src, dst FROM simple_edges UNION ALL SELECT 1, dst, src FROM simple_edges),
steps AS (
    SELECT DISTINCT 0 AS step, src AS page_id, 1::DOUBLE AS amount FROM simple_edges
    UNION ALL
    SELECT step + 1, dst, sum(amount) / sum(sum(amount)) OVER ()
    FROM steps JOIN turns ON src = page_id AND parity = step % 2
    WHERE step < 20
    GROUP BY step, dst)
SELECT page_id, sum(if(step = 20, amount, 0)) AS hub, sum(if(step = 19, amount, 0)) AS authority
FROM steps
WHERE step >= 19
GROUP BY page_id
