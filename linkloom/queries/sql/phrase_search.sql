WITH starts AS (
    SELECT page_id, terms, unnest(terms) AS term, generate_subscripts(terms, 1) AS position
    FROM document_terms)
SELECT query_id, page_id, count(*) AS occurrences
FROM query_terms q JOIN starts s ON s.term = q.terms[1]
WHERE len(q.terms) >= 2 AND s.terms[position:position + len(q.terms) - 1] = q.terms
GROUP BY query_id, page_id
