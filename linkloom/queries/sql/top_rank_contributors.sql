WITH contributions AS (
    SELECT dst, src, 0.85 * score * count(*) / sum(count(*)) OVER (PARTITION BY src) AS contribution
    FROM link_graph JOIN link_rank ON page_id = src
    GROUP BY dst, src, score)
SELECT dst AS page_id,
       row_number() OVER (PARTITION BY dst
                          ORDER BY round(contribution, 12) DESC, src)::INT AS place,
       src, contribution
FROM contributions
QUALIFY place <= 3
