-- How old the latest row of each loaded table is.
WITH latest (source, job, latest_ts) AS (
    SELECT 'raw_videos', 'videos', max(load_ts) FROM raw_videos
    UNION ALL SELECT 'video_fetches', 'videos', max(load_ts) FROM video_fetches
    UNION ALL SELECT 'search_pages', 'videos', max(fetched_at) FROM search_pages
    UNION ALL SELECT 'detail_pages', 'videos', max(fetched_at) FROM detail_pages
    UNION ALL SELECT 'raw_channels', 'channels', max(load_ts) FROM raw_channels
    UNION ALL SELECT 'channel_fetches', 'channels', max(load_ts) FROM channel_fetches
    UNION ALL SELECT 'channel_pages', 'channels', max(fetched_at) FROM channel_pages
)
SELECT *, (epoch_us(TIMESTAMP '2026-05-01') - epoch_us(latest_ts)) / 1e6 AS age_seconds,
       CASE job WHEN 'videos' THEN 86400 ELSE 604800 END::BIGINT AS max_age_seconds,
       coalesce(age_seconds > max_age_seconds, true) AS stale
FROM latest
