-- The category mart of the video table after the daily load.
WITH video_rows AS MATERIALIZED ${daily_video_load}
SELECT category_name, category_group, published_at::DATE AS published_date, count(*) AS video_count,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments, avg(duration_seconds) AS avg_duration_seconds,
       sum(has_subtitles)::BIGINT AS videos_with_subtitles,
       100 * sum(like_count) / nullif(sum(view_count), 0) AS engagement_rate_percent,
       count(*) FILTER (video_id NOT IN (SELECT video_id FROM raw_videos)) AS new_videos
FROM ${cleaned_rows} videos LEFT JOIN ${dim_categories} categories USING (category_id)
WHERE videos.category_id IS NOT NULL
GROUP BY ALL
