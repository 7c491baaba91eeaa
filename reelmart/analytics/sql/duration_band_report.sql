-- The clean videos per duration band and subtitle flag.
SELECT CASE WHEN duration_seconds < 60 THEN 'Shorts (<1 мин)' WHEN duration_seconds < 300 THEN 'Clips (1-5 мин)'
            WHEN duration_seconds < 600 THEN 'Standarts (5-10 мин)'
            WHEN duration_seconds < 1800 THEN 'Longs (10-30 мин)' END AS band,
       has_subtitles, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes,
       100 * sum(like_count) / nullif(sum(view_count), 0) AS engagement_rate_percent
FROM ${clean_videos}
GROUP BY ALL
