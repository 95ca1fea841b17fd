"""Search documents, scoring, indexing and batch retrieval for a table of queries."""
