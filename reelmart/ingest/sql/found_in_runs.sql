-- Each run's distinct videos, and what its detail responses say about them.
WITH answered AS (
    SELECT DISTINCT run_id, unnest(string_split(requested_ids, ',')) AS video_id, true AS answered
    FROM ${detail_responses}
    WHERE document IS NOT NULL
)
SELECT run_id, video_id, answered IS NOT NULL AS is_answered, malformed IS NOT NULL AS has_details,
       answered IS NULL OR coalesce(malformed, false) AS is_held
FROM (SELECT DISTINCT run_id, video_id FROM ${search_hits}) hits
LEFT JOIN answered USING (run_id, video_id)
LEFT JOIN ${video_details} details USING (run_id, video_id)
