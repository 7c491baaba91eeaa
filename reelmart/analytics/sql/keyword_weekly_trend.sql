-- The videos that mention each search term, per week.
SELECT term, date_trunc('week', published_at)::DATE AS week_start, count(*) AS video_count,
       count(DISTINCT channel_id) AS channel_count,
       coalesce(sum(view_count) FILTER (view_count >= 0), 0)::BIGINT AS total_views
FROM ${term_mentions}
WHERE published_at IS NOT NULL
GROUP BY ALL
