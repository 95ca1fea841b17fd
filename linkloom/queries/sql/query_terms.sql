SELECT query_id, regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+') AS terms
FROM search_queries
