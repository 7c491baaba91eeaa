-- The videos that were found but are not in the table even after the load, in batches.
WITH ids AS (SELECT video_id AS id FROM ${search_hits} EXCEPT SELECT video_id FROM ${daily_video_load})
FROM ${batches_of_ids}
