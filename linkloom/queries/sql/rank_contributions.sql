SELECT page_id AS src, unnest(string_split(links, ','))::BIGINT AS dst, out_degree,
       score / out_degree AS share
FROM read_rank_state
WHERE out_degree > 0
