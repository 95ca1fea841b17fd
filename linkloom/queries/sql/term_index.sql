SELECT term, page_id, count(*) AS tf
FROM (SELECT page_id, unnest(terms) AS term FROM document_terms)
GROUP BY term, page_id
