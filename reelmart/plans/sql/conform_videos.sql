-- Each distinct waiting video row with the constraints that it breaks.
WITH checked AS (
    SELECT DISTINCT fetch_id, video_id, load_ts, video_id IN (SELECT video_id FROM raw_videos) AS is_stored,
           list_filter([
               CASE WHEN video_id IS NULL THEN 'id_missing' END,
               CASE WHEN load_ts IS NULL THEN 'load_ts_missing' END,
               CASE WHEN NOT json_valid(topic_categories) THEN 'topics_not_json' END,
               CASE WHEN NOT json_valid(raw_payload) THEN 'payload_not_json' END
           ], lambda rule: rule IS NOT NULL) AS faults
    FROM video_fetches
), keyed AS (
    SELECT *, min(fetch_id) FILTER (len(faults) = 0) OVER (PARTITION BY video_id) AS first_sound FROM checked
)
SELECT fetch_id, video_id, load_ts,
       faults || CASE WHEN is_stored THEN ['key_stored'] WHEN first_sound < fetch_id THEN ['key_repeated'] ELSE [] END
           AS violations,
       len(violations) = 0 AS accepted
FROM keyed
