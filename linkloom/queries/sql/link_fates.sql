WITH redirect_titles AS (
    SELECT replace(title, '_', ' ') AS normal_title
    FROM wiki_pages
    WHERE ns = 0 AND page_id IN (SELECT from_id FROM redirect_ids)),
fates AS (
    SELECT from_id,
           CASE WHEN from_id IS NULL OR ns IS NULL OR coalesce(title, '') = '' THEN 'malformed'
                WHEN ns <> 0 THEN 'other_namespace'
                WHEN from_id IN (SELECT from_id FROM redirect_ids) THEN 'from_redirect'
                WHEN replace(title, '_', ' ') IN (SELECT normal_title FROM articles) THEN 'edge'
                WHEN replace(title, '_', ' ') IN (SELECT normal_title FROM redirect_titles)
                    THEN 'to_redirect'
                ELSE 'unknown_target' END AS fate
    FROM page_links)
SELECT fate, count(*) AS n_links, count(DISTINCT from_id) AS n_sources FROM fates GROUP BY fate
