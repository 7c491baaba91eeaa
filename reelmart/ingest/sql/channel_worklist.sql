-- The first 300 channel ids of videos in batches.
WITH ids AS (SELECT DISTINCT channel_id AS id FROM raw_videos WHERE trim(channel_id, ' ') <> '' ORDER BY id LIMIT 300)
SELECT * REPLACE (batch_no::INTEGER AS batch_no) FROM ${batches_of_ids}
