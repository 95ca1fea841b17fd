"""Link graph algorithms. Each takes an edge DataFrame with ``src`` and ``dst`` columns."""
