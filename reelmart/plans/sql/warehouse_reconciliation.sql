-- The videos and views of each day in the video table, in what the models leave out, and in the three models.
WITH dated AS (
    SELECT published_at::DATE AS published_date, view_count, category_id,
           video_id IN (SELECT video_id FROM ${clean_rejects}) AS is_rejected
    FROM raw_videos
), counted (published_date, source, videos, views) AS (
    SELECT published_date, 'raw', 1, view_count FROM dated
    UNION ALL SELECT published_date, 'rejected', 1, view_count FROM dated WHERE is_rejected
    UNION ALL SELECT published_date, 'uncategorised', 1, view_count FROM dated
        WHERE NOT is_rejected AND category_id IS NULL
    UNION ALL SELECT published_at::DATE, 'clean', 1, view_count FROM ${clean_videos}
    UNION ALL SELECT published_date, 'channel', videos_count, total_views FROM ${channel_daily}
    UNION ALL SELECT published_date, 'category', video_count, total_views FROM ${category_daily}
), days AS (
    SELECT published_date, coalesce(COLUMNS('.*_(videos|views)'), 0)::BIGINT
    FROM (
        PIVOT counted ON source IN ('raw', 'rejected', 'uncategorised', 'clean', 'channel', 'category')
        USING sum(videos) AS videos, sum(views) AS views
    )
)
SELECT *, clean_videos = raw_videos - rejected_videos AND clean_views = raw_views - rejected_views
          AND channel_videos = clean_videos AND channel_views = clean_views
          AND category_videos = clean_videos - uncategorised_videos
          AND category_views = clean_views - uncategorised_views AS balanced
FROM days
