WITH positions AS (
    SELECT page_id, signal,
           rank() OVER (PARTITION BY signal ORDER BY amount)
               + (count(*) OVER (PARTITION BY signal, amount) - 1) / 2 AS position
    FROM signal_values),
pairs(signal_a, signal_b) AS (
    VALUES ('descriptionsize', 'editcount'), ('descriptionsize', 'pageview'),
           ('descriptionsize', 'score'), ('editcount', 'pageview'), ('editcount', 'score'),
           ('pageview', 'score'))
SELECT signal_a, signal_b,
       if(count(DISTINCT a.position) > 1 AND count(DISTINCT b.position) > 1,
          corr(a.position, b.position), NULL) AS correlation,
       count(a.page_id) AS n_documents
FROM pairs
LEFT JOIN positions a ON a.signal = signal_a
LEFT JOIN positions b ON b.signal = signal_b AND b.page_id = a.page_id
GROUP BY signal_a, signal_b
