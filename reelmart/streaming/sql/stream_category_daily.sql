-- The clean first arrivals that have a category id, per category name, group and day.
WITH video_rows AS (FROM video_fetches QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetch_id) = 1)
SELECT category_name, category_group, published_at::DATE AS published_date, count(*) AS video_count,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments,
       100 * sum(like_count) / nullif(sum(view_count), 0) AS engagement_rate_percent
FROM ${cleaned_rows} videos LEFT JOIN ${dim_categories} categories USING (category_id)
WHERE videos.category_id IS NOT NULL
GROUP BY ALL
