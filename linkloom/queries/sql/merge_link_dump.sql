WITH complete AS (
    SELECT *
    FROM (SELECT from_id, title, ns, 'stored' AS origin FROM page_links
          UNION ALL
          SELECT from_id, title, ns, 'dump' FROM export_sql_dump WHERE source_table = 'pagelinks')
    WHERE from_id IS NOT NULL AND ns IS NOT NULL AND title <> '')
SELECT *
FROM complete
WHERE origin = 'dump' OR from_id NOT IN (SELECT from_id FROM complete WHERE origin = 'dump')
