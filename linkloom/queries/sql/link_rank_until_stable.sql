SELECT page_id, score, step AS iterations, max_change < 0.10 AS converged
FROM rank_steps JOIN rank_convergence_trace USING (step)
WHERE step = (SELECT min(step) FROM rank_convergence_trace WHERE max_change < 0.10 OR step = 10)
