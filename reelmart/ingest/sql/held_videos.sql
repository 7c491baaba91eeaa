-- The first search item of each video that its run can't store.
SELECT run_id, video_id, CASE WHEN is_answered THEN 'bad_count' ELSE 'no_answer' END AS reason,
       load_ts AS fetched_at, response_id, item_no
FROM ${search_hits} hits JOIN ${found_in_runs} verdicts USING (run_id, video_id)
WHERE is_held
QUALIFY row_number() OVER (PARTITION BY run_id, video_id ORDER BY load_ts, response_id, item_no) = 1
