-- What each video run adds when they take effect in logical order.
WITH runs AS (
    SELECT run_id, logical_ts, row_number() OVER (ORDER BY logical_ts, run_id) AS turn
    FROM load_runs
    WHERE job = 'videos'
), judged AS (
    SELECT run_id, video_id, is_held,
           NOT is_held AND video_id NOT IN (SELECT video_id FROM raw_videos)
               AND turn = min(turn) OVER (PARTITION BY video_id, is_held) AS is_inserted
    FROM ${found_in_runs} videos JOIN runs USING (run_id)
), counted AS (
    SELECT run_id, logical_ts, count(video_id) AS videos_found, count(*) FILTER (is_held) AS videos_held,
           count(*) FILTER (is_inserted) AS videos_inserted,
           count(*) FILTER (NOT is_held AND NOT is_inserted) AS videos_skipped
    FROM runs LEFT JOIN judged USING (run_id)
    GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM raw_videos) + sum(videos_inserted) OVER (ORDER BY logical_ts, run_id))::BIGINT
          AS table_rows
FROM counted
