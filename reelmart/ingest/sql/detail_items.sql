-- The items of the detail responses, with their position and video id.
SELECT run_id, fetched_at, response_id, item_no, item ->> '$.id' AS video_id, item
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM ${detail_responses})
