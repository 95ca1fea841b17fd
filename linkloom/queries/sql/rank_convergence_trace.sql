SELECT step, max(change) AS max_change, avg(change) AS mean_change, sum(score) AS total_score
FROM rank_steps
WHERE step > 0
GROUP BY step
