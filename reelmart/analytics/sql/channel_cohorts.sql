-- The active channels of each cohort and month.
WITH activity AS (
    SELECT channel_id, published_at,
           date_trunc('month', min(published_at) OVER (PARTITION BY channel_id))::DATE AS cohort_month
    FROM raw_videos
    WHERE channel_id IS NOT NULL AND published_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT channel_id) AS cohort_size FROM activity GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, published_at::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT channel_id) AS active_channels, active_channels / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
