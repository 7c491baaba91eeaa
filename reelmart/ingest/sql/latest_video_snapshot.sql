-- Each video's newest version.
SELECT video_id, channel_id, title, view_count, like_count, comment_count, load_ts, fetch_id,
       count(*) OVER (PARTITION BY video_id) AS versions
FROM (SELECT DISTINCT * FROM video_fetches UNION ALL BY NAME FROM raw_videos)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY load_ts DESC, fetch_id DESC NULLS LAST) = 1
