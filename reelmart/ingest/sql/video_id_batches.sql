-- All stored video ids in batches.
WITH ids AS (SELECT video_id AS id FROM raw_videos WHERE video_id <> '')
FROM ${batches_of_ids}
