-- The ids of videos that their tables lack.
SELECT 'channel' AS relation, channel_id AS missing_id, count(*) AS videos, max(load_ts) AS last_load_ts
FROM raw_videos ANTI JOIN raw_channels USING (channel_id)
WHERE channel_id IS NOT NULL
GROUP BY channel_id
UNION ALL
SELECT 'category', category_id, count(*), max(load_ts)
FROM raw_videos ANTI JOIN video_categories USING (category_id)
WHERE category_id IS NOT NULL
GROUP BY category_id
