SELECT page_id, signal,
       coalesce(ln(1 + amount) / nullif(max(ln(1 + amount)) OVER (PARTITION BY signal), 0), 0)
           AS scaled
FROM signal_values
