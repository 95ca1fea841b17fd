SELECT page_id, regexp_extract_all(lower(unnest([title, description])), '[\p{L}\p{Nd}]+') AS terms
FROM publish_search_documents
