-- The video ids in more than one waiting row.
SELECT video_id, count(*) AS row_count, count(DISTINCT fetch_id) AS fetch_count, row_count - fetch_count AS redelivered,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
       count(DISTINCT (channel_id, published_at, title)) > 1 AS conflicting
FROM video_fetches
GROUP BY video_id
HAVING count(*) > 1
