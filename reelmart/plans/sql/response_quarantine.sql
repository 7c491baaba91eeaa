-- Each unusable response with its reason, and what became of its request.
WITH landed AS (
    SELECT 'search' AS source, *, page_token AS request FROM search_pages
    UNION BY NAME SELECT 'detail' AS source, *, requested_ids AS request FROM detail_pages
    UNION BY NAME SELECT 'channel' AS source, *, batch_no::VARCHAR AS request FROM channel_pages
), judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN body IS NULL THEN 'no_body'
                   WHEN NOT (json_valid(body) AND regexp_matches(body, '^\s*\{')) THEN 'bad_body' END AS reason
    FROM landed
)
SELECT source, response_id, run_id, logical_ts, fetched_at, http_status, body, reason,
       count(*) OVER of_request AS attempts, min(fetched_at) FILTER (reason IS NULL) OVER of_request AS answered_at
FROM judged LEFT JOIN load_runs USING (run_id)
WINDOW of_request AS (PARTITION BY source, run_id, request)
QUALIFY reason IS NOT NULL
