-- The seconds from publication to load, per load day.
SELECT load_ts::DATE AS load_date, count(*) AS videos, count(*) - count(seconds) AS unknown_lag,
       count(*) FILTER (seconds < 0) AS early, count(*) FILTER (seconds > 172800) AS late,
       median(seconds) AS median_lag_seconds, max(seconds) AS max_lag_seconds
FROM (SELECT load_ts, (epoch_us(load_ts) - epoch_us(published_at)) / 1e6 AS seconds FROM raw_videos)
GROUP BY ALL
