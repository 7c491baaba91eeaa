-- Each row that a run writes when all runs take effect in logical order, as that run leaves it.
WITH runs AS (
    SELECT run_id, job, logical_ts, row_number() OVER (ORDER BY logical_ts, run_id) AS turn FROM load_runs
), writes AS (
    SELECT *, 0 AS turn FROM raw_channels
    UNION ALL BY NAME
    SELECT * FROM ${channel_items} items JOIN runs USING (run_id) WHERE verdict = 'ok' AND job = 'channels'
), replayed AS (
    SELECT *, first_value(published_at) OVER (of_channel ORDER BY turn, load_ts, response_id, item_no) AS opened_at,
           max(load_ts) OVER (of_channel ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ts
    FROM writes
    WINDOW of_channel AS (PARTITION BY channel_id)
    QUALIFY row_number() OVER (PARTITION BY channel_id, turn ORDER BY load_ts DESC, response_id, item_no) = 1
)
SELECT run_id, job, logical_ts, video_id AS row_id, 'inserted' AS action, title AS name, published_at,
       coalesce(view_count, 0) AS view_count, load_ts
FROM ${search_hits} hits
JOIN ${found_in_runs} verdicts USING (run_id, video_id)
LEFT JOIN ${last_details} details USING (run_id, video_id)
JOIN runs USING (run_id)
WHERE job = 'videos' AND NOT is_held AND video_id NOT IN (SELECT video_id FROM raw_videos)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY turn, load_ts, response_id, item_no) = 1
UNION ALL
SELECT run_id, job, logical_ts, channel_id, CASE WHEN before_ts IS NULL THEN 'inserted' ELSE 'updated' END,
       channel_name, opened_at, view_count, load_ts
FROM replayed
WHERE turn > 0 AND coalesce(load_ts > before_ts, true)
