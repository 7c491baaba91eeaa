-- Each run's chain of pages, followed one page at a time.
WITH RECURSIVE answers AS (
    SELECT run_id, page_token, len(items) AS item_count, nullif(document ->> '$.nextPageToken', '') AS next_token,
           coalesce(hits.videos, 0) AS videos
    FROM ${search_responses} opened
    LEFT JOIN (SELECT response_id, count(*) AS videos FROM ${search_hits} GROUP BY ALL) hits USING (response_id)
    WHERE document IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, page_token ORDER BY fetched_at DESC, response_id DESC) = 1
), walk (run_id, outcome, pages, videos_seen, token) AS (
    SELECT DISTINCT run_id, NULL::VARCHAR, 0, 0::BIGINT, NULL::VARCHAR FROM search_pages
    UNION ALL
    SELECT walk.run_id,
           CASE WHEN item_count IS NULL THEN 'broken' WHEN item_count = 0 THEN 'empty'
                WHEN next_token IS NULL THEN 'complete'
                WHEN videos_seen + videos >= 2000 OR pages = 49 THEN 'capped' END,
           pages + (item_count IS NOT NULL)::INTEGER, videos_seen + coalesce(videos, 0), next_token
    FROM walk LEFT JOIN answers ON walk.run_id = answers.run_id AND token IS NOT DISTINCT FROM page_token
    WHERE outcome IS NULL
)
SELECT run_id, outcome, pages, videos_seen,
       CASE WHEN outcome IN ('broken', 'empty') THEN 0 ELSE videos_seen END AS videos_kept
FROM walk
WHERE outcome IS NOT NULL
