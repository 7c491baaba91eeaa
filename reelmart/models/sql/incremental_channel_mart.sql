-- The channel-day mart rebuilt in full from the stored and the waiting videos.
SELECT channel_id, published_at::DATE AS published_date, count(*) AS videos_count,
       count(*) FILTER (is_new) AS new_videos,
       sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments,
       100 * sum(like_count) / nullif(sum(view_count), 0) AS engagement_rate_percentage
FROM ${clean_with_waiting}
GROUP BY ALL
