-- The clean videos that have a category id, per category name, group and day.
SELECT category_name, category_group, published_at::DATE AS published_date, count(*) AS video_count,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments, avg(duration_seconds) AS avg_duration_seconds,
       sum(has_subtitles)::BIGINT AS videos_with_subtitles,
       100 * sum(like_count) / nullif(sum(view_count), 0) AS engagement_rate_percent
FROM ${clean_videos} videos LEFT JOIN ${dim_categories} categories USING (category_id)
WHERE videos.category_id IS NOT NULL
GROUP BY ALL
