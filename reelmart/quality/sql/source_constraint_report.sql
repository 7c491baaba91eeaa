-- Each rule's violations among the stored and the waiting video rows.
WITH checked AS (
    SELECT 'raw_videos' AS source, * FROM raw_videos
    UNION ALL BY NAME SELECT 'video_fetches' AS source, * FROM video_fetches
), rules AS (
    SELECT unnest(['video_id', 'channel_id', 'published_at', 'title', 'view_count', 'like_count']) AS column_name,
           'not_null' AS rule
    UNION ALL
    SELECT unnest(['view_count', 'like_count', 'comment_count', 'dislike_count', 'favorite_count']), 'non_negative'
), outcomes AS (
    SELECT source, column_name, rule, video_id,
           CASE rule WHEN 'not_null' THEN (fields ->> column_name) IS NULL
                     ELSE TRY_CAST(fields ->> column_name AS BIGINT) < 0 END AS broken
    FROM (SELECT *, unnest(['raw_videos', 'video_fetches']) AS source FROM rules) lines
    LEFT JOIN (SELECT source, video_id, to_json(checked) AS fields FROM checked) videos USING (source)
)
SELECT source, column_name, rule, count(video_id) AS rows_checked, count(video_id) FILTER (broken) AS violations,
       min(video_id) FILTER (broken) AS first_video_id
FROM outcomes
GROUP BY ALL
