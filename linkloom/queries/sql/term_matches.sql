SELECT query_id, term, page_id, tf
FROM (SELECT DISTINCT query_id, unnest(terms) AS term FROM query_terms) JOIN term_index USING (term)
