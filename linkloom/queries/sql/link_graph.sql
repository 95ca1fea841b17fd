SELECT l.from_id AS src, o.page_id AS dst
FROM remove_redirect_sources l
JOIN title_owners o ON o.normal_title = replace(l.title, '_', ' ')
