-- The clean model of the stored videos and the first arrivals of unseen ones; is_new tells them apart.
WITH video_rows AS (FROM raw_videos UNION ALL BY NAME FROM ${insert_new_videos})
SELECT *, video_id NOT IN (SELECT video_id FROM raw_videos) AS is_new
FROM ${cleaned_rows}
