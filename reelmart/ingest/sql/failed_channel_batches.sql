-- The last response of each batch that never had an item.
SELECT run_id, batch_no, count(*) OVER batch AS attempts, http_status,
       len(regexp_extract_all(requested_ids, '[^,]+'))::INTEGER AS requested,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            ELSE 'empty' END AS reason
FROM ${channel_responses}
WINDOW batch AS (PARTITION BY run_id, batch_no)
QUALIFY max(len(items)) OVER batch = 0 AND row_number() OVER (batch ORDER BY fetched_at DESC, response_id DESC) = 1
