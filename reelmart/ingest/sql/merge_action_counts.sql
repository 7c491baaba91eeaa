-- What the two loads do with each distinct fetch, counted by day.
WITH video_actions AS (
    SELECT 'videos' AS target, load_ts::DATE AS load_date,
           CASE WHEN fetch_id IN (SELECT fetch_id FROM ${insert_new_videos}) THEN 'inserted'
                ELSE 'skipped' END AS action
    FROM (SELECT DISTINCT fetch_id, load_ts FROM video_fetches)
), channel_fetches_in_turn AS (
    SELECT accepted, fetches.load_ts,
           greatest(raw_channels.load_ts, max(fetches.load_ts) OVER (
               PARTITION BY channel_id, accepted ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS stored_ts
    FROM ${conform_channels} fetches LEFT JOIN raw_channels USING (channel_id)
), channel_actions AS (
    SELECT 'channels', load_ts::DATE,
           CASE WHEN NOT accepted THEN 'rejected' WHEN stored_ts IS NULL THEN 'inserted'
                WHEN load_ts > stored_ts THEN 'updated' ELSE 'skipped' END
    FROM channel_fetches_in_turn
)
SELECT target, load_date, action, count(*) AS row_count
FROM (FROM video_actions UNION ALL FROM channel_actions)
GROUP BY ALL
