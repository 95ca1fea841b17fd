SELECT page_id, sum(0.25 * scaled) AS blended FROM scaled_signals GROUP BY page_id
