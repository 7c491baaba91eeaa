-- The video runs of each day from 2025-12-01 to 2026-04-30.
WITH due AS (SELECT DATE '2025-12-01' + number::INTEGER AS logical_date FROM range(151) numbers (number))
SELECT logical_date, count(run_id) AS runs, count(started_at) AS started,
       count(*) FILTER (run_id IN (SELECT run_id FROM ${search_responses} WHERE document IS NOT NULL)) AS fetched,
       CASE WHEN runs = 0 THEN 'no_run' WHEN fetched > 0 THEN 'fetched' WHEN started = 0 THEN 'queued'
            ELSE 'no_results' END AS state
FROM due LEFT JOIN load_runs ON logical_ts::DATE = logical_date AND job = 'videos'
GROUP BY logical_date
