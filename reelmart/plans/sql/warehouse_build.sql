-- The rows and views of each model.
SELECT 'staging_videos' AS model, count(*) AS row_count, coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM ${staging_videos}
UNION ALL SELECT 'dim_categories', count(*), NULL FROM ${dim_categories}
UNION ALL SELECT 'clean_videos', count(*), coalesce(sum(view_count), 0)::BIGINT FROM ${clean_videos}
UNION ALL SELECT 'rising_videos', count(*), coalesce(sum(views_day_1), 0)::BIGINT FROM ${rising_videos}
UNION ALL SELECT 'channel_daily', count(*), coalesce(sum(total_views), 0)::BIGINT FROM ${channel_daily}
UNION ALL SELECT 'category_daily', count(*), coalesce(sum(total_views), 0)::BIGINT FROM ${category_daily}
