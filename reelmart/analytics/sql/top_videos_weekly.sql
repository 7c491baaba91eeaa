-- The ten most viewed clean videos of each category and week.
SELECT category_id, date_trunc('week', published_at)::DATE AS week_start,
       (row_number() OVER (PARTITION BY category_id, week_start ORDER BY view_count DESC, video_id))::INTEGER
           AS position,
       video_id, channel_id, title, view_count
FROM ${clean_videos}
WHERE category_id IS NOT NULL
QUALIFY position <= 10
