-- The clean model of the stored videos.
WITH video_rows AS (FROM raw_videos)
FROM ${cleaned_rows}
