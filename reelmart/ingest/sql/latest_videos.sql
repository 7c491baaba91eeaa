-- The newest 2000 videos.
SELECT (row_number() OVER (ORDER BY published_at DESC, video_id))::INTEGER AS position,
       video_id, channel_id, title, published_at
FROM raw_videos
WHERE published_at IS NOT NULL
QUALIFY position <= 2000
