-- The search items that name a video.
SELECT response_id, item_no::INTEGER AS item_no, run_id, item ->> '$.id.videoId' AS video_id,
       item ->> '$.snippet.channelId' AS channel_id, ${time_of_item} AS published_at,
       item ->> '$.snippet.title' AS title, fetched_at AS load_ts, item::VARCHAR AS raw_payload
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM ${search_responses})
WHERE json_type(item, '$.id.videoId') = 'VARCHAR' AND (item ->> '$.id.videoId') <> ''
