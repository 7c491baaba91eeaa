-- The stored values that differ from their payload's.
WITH opened AS (
    SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS item FROM raw_videos
), compared (video_id, field, payload_value, delivered, kept) AS (
    SELECT video_id, 'video_id', item ->> '$.id.videoId', item ->> '$.id.videoId', video_id FROM opened
    UNION ALL
    SELECT video_id, 'channel_id', item ->> '$.snippet.channelId', item ->> '$.snippet.channelId', channel_id
    FROM opened
    UNION ALL
    SELECT video_id, 'title', item ->> '$.snippet.title', item ->> '$.snippet.title', title FROM opened
    UNION ALL
    SELECT video_id, 'published_at', item ->> '$.snippet.publishedAt', ${time_of_item}::VARCHAR, published_at::VARCHAR
    FROM opened
)
SELECT video_id, field, CASE WHEN kept IS NULL THEN 'missing' ELSE 'different' END AS finding, payload_value
FROM compared
WHERE delivered IS NOT NULL AND delivered IS DISTINCT FROM kept
