-- The clean videos by country and category group, at all four levels.
SELECT ['both', 'country', 'group', 'total'][grouping(country, category_group) + 1] AS level, country, category_group,
       count(*) AS video_count, count(DISTINCT channel_id) AS channel_count, sum(view_count)::BIGINT AS total_views
FROM (
    SELECT channel_id, videos.view_count, coalesce(nullif(country, ''), 'unknown') AS country,
           coalesce(category_group, 'unknown') AS category_group
    FROM ${clean_videos} videos
    LEFT JOIN raw_channels USING (channel_id)
    LEFT JOIN ${dim_categories} categories USING (category_id)
)
GROUP BY CUBE (country, category_group)
HAVING count(*) > 0
