SELECT title, coalesce(ns, 0) AS ns,
       if(ns_name IS NULL, title, title[length(ns_name) + 2:]) AS bare_title, pageview
FROM stream_view_totals
LEFT JOIN wiki_namespaces ON ns_name = nullif(regexp_extract(title, '^([^:]*):', 1), '')
