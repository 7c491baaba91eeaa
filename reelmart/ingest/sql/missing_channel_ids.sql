-- The requested channels that their run never got.
SELECT run_id, channel_id, min(batch_no) AS batch_no,
       CASE WHEN bool_or(usable) THEN 'not_returned' ELSE 'request_failed' END AS reason
FROM ${channel_requests} requests ANTI JOIN ${channel_items} returned USING (run_id, channel_id)
GROUP BY run_id, channel_id
