-- The clean videos in each hour of the week.
WITH week AS (SELECT (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour FROM range(168) slots (slot))
SELECT week.weekday, week.hour, count(video_id) AS video_count, median(view_count::DOUBLE) AS median_views,
       count(*) FILTER (like_count >= 1000) / nullif(count(video_id), 0) AS viral_share
FROM week LEFT JOIN ${clean_videos} videos ON isodow(published_at) = week.weekday AND hour(published_at) = week.hour
GROUP BY ALL
