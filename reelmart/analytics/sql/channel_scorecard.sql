-- Each stored channel with the totals of its clean videos.
SELECT channel_id, channel_name, country, subscriber_count, count(video_id) AS video_count,
       coalesce(sum(videos.view_count), 0)::BIGINT AS total_views, coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       100 * total_likes::DOUBLE / nullif(total_views, 0) AS engagement_rate_percent,
       CASE WHEN subscriber_count > 0 THEN total_views / subscriber_count END AS views_per_subscriber,
       first(video_id ORDER BY videos.view_count DESC, video_id) AS top_video_id,
       max(videos.published_at) AS last_published_at
FROM raw_channels LEFT JOIN ${clean_videos} videos USING (channel_id)
GROUP BY channel_id, channel_name, country, subscriber_count
