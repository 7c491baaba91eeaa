-- Each video with its channel's last subscriber count before publication.
WITH counts AS (
    SELECT channel_id, load_ts AS known_at, arg_min(subscriber_count, fetch_id) AS subscribers
    FROM channel_fetches
    WHERE subscriber_count IS NOT NULL
    GROUP BY ALL
)
SELECT video_id, videos.channel_id, published_at, subscribers, known_at,
       CASE WHEN view_count >= 0 AND subscribers > 0 THEN view_count / subscribers END AS views_per_subscriber
FROM raw_videos videos ASOF LEFT JOIN counts ON videos.channel_id = counts.channel_id AND published_at >= known_at
WHERE videos.channel_id IS NOT NULL AND published_at IS NOT NULL
