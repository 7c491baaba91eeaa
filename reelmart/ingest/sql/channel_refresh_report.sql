-- The requested, accepted and processed channels of each refresh run.
WITH requests AS (FROM ${channel_requests}), storable AS (
    SELECT run_id, channel_id, coalesce(items.load_ts > raw_channels.load_ts, true) AS takes_effect
    FROM ${channel_items} items LEFT JOIN raw_channels USING (channel_id)
    WHERE verdict = 'ok'
), counted AS (
    SELECT run_id,
           (SELECT count(DISTINCT channel_id) FROM requests WHERE run_id = runs.run_id) AS requested,
           (SELECT count(DISTINCT channel_id) FROM storable WHERE run_id = runs.run_id) AS accepted,
           (SELECT count(DISTINCT channel_id) FROM storable WHERE run_id = runs.run_id AND takes_effect) AS processed
    FROM load_runs runs
    WHERE job = 'channels'
)
SELECT *, CASE WHEN requested = 0 THEN 0 ELSE 100 * processed / requested END AS success_rate,
       requested = 0 OR 5 * processed < 4 * requested AS low_success, processed = 0 AS none_processed
FROM counted
