-- Each started video run's bound, and the videos from it on.
WITH bounds AS (
    SELECT run_id, logical_ts::DATE >= started_at AS fell_back,
           (CASE WHEN fell_back THEN started_at::DATE - 1 ELSE logical_ts::DATE END)::TIMESTAMP AS day_start
    FROM load_runs
    WHERE job = 'videos' AND started_at IS NOT NULL
)
SELECT run_id, day_start, strftime(day_start, '%Y-%m-%dT%H:%M:%SZ') AS published_after, fell_back,
       (SELECT count(*) FROM raw_videos WHERE published_at >= day_start) AS videos_in_slice,
       (SELECT count(*) FROM raw_videos WHERE published_at::DATE = day_start::DATE) AS videos_on_day
FROM bounds
