-- The channel ids of videos that aren't blank.
SELECT channel_id, count(*) AS videos FROM raw_videos WHERE trim(channel_id, ' ') <> '' GROUP BY channel_id
