-- The channels of videos, longest unrefreshed first.
SELECT channel_id, last_refreshed, videos, place AS position, (place + 49) // 50 AS batch_no
FROM (
    SELECT channel_id, raw_channels.load_ts AS last_refreshed, count(*) AS videos,
           row_number() OVER (ORDER BY raw_channels.load_ts NULLS FIRST, channel_id) AS place
    FROM raw_videos LEFT JOIN raw_channels USING (channel_id)
    WHERE trim(channel_id, ' ') <> ''
    GROUP BY channel_id, raw_channels.load_ts
)
