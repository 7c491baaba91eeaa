-- The clean videos per channel, title and day.
SELECT channel_id, title, published_at::DATE AS published_date, count(*) AS videos_count,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments, avg(duration_seconds) AS avg_duration_seconds,
       sum(has_subtitles)::BIGINT AS videos_with_subtitles,
       100 * sum(like_count) / nullif(sum(view_count), 0) AS engagement_rate_percentage
FROM ${clean_videos}
GROUP BY ALL
