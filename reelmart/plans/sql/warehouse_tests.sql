-- The failures of the thirteen data tests.
WITH videos AS ${clean_videos}, channels AS ${channel_daily}, categories AS ${category_daily},
tests (model, column_name, rule, failures) AS (
    SELECT 'clean_videos', 'video_id', 'not_null', count(*) - count(video_id) FROM videos
    UNION ALL SELECT 'clean_videos', 'view_count', 'not_null', count(*) - count(view_count) FROM videos
    UNION ALL SELECT 'clean_videos', 'like_count', 'not_null', count(*) - count(like_count) FROM videos
    UNION ALL SELECT 'clean_videos', 'duration_seconds', 'not_null', count(*) - count(duration_seconds) FROM videos
    UNION ALL SELECT 'clean_videos', 'published_at', 'not_null', count(*) - count(published_at) FROM videos
    UNION ALL SELECT 'clean_videos', 'video_id', 'unique', count(*)
        FROM (SELECT video_id FROM videos GROUP BY video_id HAVING count(video_id) > 1)
    UNION ALL SELECT 'clean_videos', 'view_count', 'non_negative', count(*) FILTER (view_count < 0) FROM videos
    UNION ALL SELECT 'channel_daily', 'channel_id', 'not_null', count(*) - count(channel_id) FROM channels
    UNION ALL SELECT 'channel_daily', 'total_views', 'not_null', count(*) - count(total_views) FROM channels
    UNION ALL SELECT 'channel_daily', 'engagement_rate_percentage', 'range_0_100', count(*)
        FROM ${engagement_rate_violations}
    UNION ALL SELECT 'category_daily', 'category_name', 'not_null', count(*) - count(category_name) FROM categories
    UNION ALL SELECT 'category_daily', 'video_count', 'not_null', count(*) - count(video_count) FROM categories
    UNION ALL SELECT 'category_daily', 'total_views', 'not_null', count(*) - count(total_views) FROM categories
)
SELECT *, failures = 0 AS passed FROM tests
