-- The videos with a search term in their title.
SELECT video_id, title, published_at, list(term ORDER BY term) AS terms FROM ${term_mentions} GROUP BY ALL
