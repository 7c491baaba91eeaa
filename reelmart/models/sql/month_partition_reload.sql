-- The clean videos per month, with the waiting ones of April 2026.
SELECT strftime(published_at, '%Y%m')::INTEGER AS ym, count(*) AS video_count, count(*) FILTER (is_new) AS added_videos,
       sum(view_count)::BIGINT AS total_views, min(published_at) AS first_published, max(published_at) AS last_published
FROM ${clean_with_waiting}
WHERE NOT is_new OR strftime(published_at, '%Y%m') = '202604'
GROUP BY ALL
