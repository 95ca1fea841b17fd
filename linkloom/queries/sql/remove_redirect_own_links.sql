WITH marked AS (
    SELECT l.from_id, replace(l.title, '_', ' ') AS title,
           EXISTS (SELECT 1 FROM page_redirects r
                   WHERE r.ns = 0 AND r.from_id = l.from_id
                     AND replace(r.title, '_', ' ') = replace(l.title, '_', ' ')) AS is_own
    FROM page_links l
    WHERE l.ns = 0 AND l.from_id IS NOT NULL AND l.title <> '')
SELECT from_id, title, title IN (SELECT title FROM marked WHERE is_own) AS title_lost_link
FROM marked
WHERE NOT is_own
