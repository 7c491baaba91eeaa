-- Whether each channel went without a refresh and a video for the 90 days before 2026-05-01.
WITH last_videos AS (SELECT channel_id, max(published_at) AS last_published FROM raw_videos GROUP BY channel_id)
SELECT channel_id, channel_name, load_ts,
       load_ts < TIMESTAMP '2026-01-31' AND coalesce(last_published <= TIMESTAMP '2026-01-31', true) AS expired
FROM raw_channels LEFT JOIN last_videos USING (channel_id)
