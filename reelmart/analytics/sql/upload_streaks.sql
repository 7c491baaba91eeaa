-- Each channel's runs of consecutive days, found as islands.
WITH days AS (
    SELECT DISTINCT channel_id, published_at::DATE AS active
    FROM raw_videos
    WHERE channel_id IS NOT NULL AND published_at IS NOT NULL
), runs AS (
    SELECT channel_id, min(active) AS first_day, count(*) AS days_long,
           min(active) - lag(max(active)) OVER (PARTITION BY channel_id ORDER BY island) - 1 AS pause
    FROM (SELECT *, active - (row_number() OVER (PARTITION BY channel_id ORDER BY active))::INTEGER AS island FROM days)
    GROUP BY channel_id, island
)
SELECT channel_id, sum(days_long)::BIGINT AS active_days, count(*) AS streaks, max(days_long) AS longest_streak_days,
       first(first_day ORDER BY days_long DESC, first_day) AS longest_streak_start,
       coalesce(max(pause), 0) AS longest_pause_days
FROM runs
GROUP BY channel_id
