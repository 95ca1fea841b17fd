WITH RECURSIVE pointers AS (
    SELECT from_id, page_id
    FROM (SELECT from_id, min(nullif(replace(title, '_', ' '), '')) AS normal_title
          FROM page_redirects WHERE ns = 0 AND from_id IS NOT NULL GROUP BY from_id)
    LEFT JOIN named_pages USING (normal_title)),
walks AS (
    SELECT from_id, page_id, [from_id] AS followed FROM pointers
    UNION ALL
    SELECT w.from_id, p.page_id, list_append(followed, p.from_id)
    FROM walks w JOIN pointers p ON p.from_id = w.page_id
    WHERE NOT list_contains(followed, p.from_id))
SELECT from_id,
       CASE WHEN page_id IS NULL THEN 'broken'
            WHEN list_contains(followed, page_id) THEN 'loop'
            ELSE 'resolved' END AS status,
       if(status = 'resolved', page_id, NULL) AS target_id,
       if(status = 'resolved', len(followed), NULL)::INT AS hops
FROM walks
QUALIFY len(followed) = max(len(followed)) OVER (PARTITION BY from_id)
