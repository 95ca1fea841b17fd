SELECT title, count(*) AS editcount FROM distinct_edits GROUP BY title
