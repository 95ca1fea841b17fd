SELECT category, count(*) AS n_articles, sum(coalesce(score, 0)) AS total_score,
       first(page_id ORDER BY round(coalesce(score, 0), 9) DESC, page_id) AS top_page_id
FROM category_members LEFT JOIN link_rank USING (page_id)
GROUP BY category
