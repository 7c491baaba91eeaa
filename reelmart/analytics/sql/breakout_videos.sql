-- The clean videos with ten times the median views of their channel's previous twenty.
SELECT video_id, channel_id, published_at, view_count, median(view_count::DOUBLE) OVER earlier AS baseline_views,
       view_count / baseline_views AS multiple
FROM ${clean_videos}
WINDOW earlier AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND baseline_views > 0 AND view_count >= 10 * baseline_views
