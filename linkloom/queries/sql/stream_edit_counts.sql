SELECT title, count(*) AS editcount, max(edited_at) AS last_edited_at
FROM distinct_edits
GROUP BY title
