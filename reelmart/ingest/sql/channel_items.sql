-- The typed channel items with their run and verdict.
WITH typed AS (
    SELECT run_id, response_id, item_no::INTEGER AS item_no, item, fetched_at, item ->> '$.id' AS channel_id,
           regexp_replace(
               coalesce(item ->> '$.snippet.title', ''), '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g'
           ) AS channel_name,
           list_transform(
               json_extract_string(
                   coalesce(item, 'null'),
                   ['$.statistics.viewCount', '$.statistics.subscriberCount', '$.statistics.videoCount']
               ),
               lambda digits: ${count_of_text}
           ) AS counts
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM ${channel_responses})
)
SELECT run_id, response_id, item_no, channel_id, channel_name,
       left(coalesce(item ->> '$.snippet.description', ''), 1000) AS description,
       ${time_of_item} AS published_at, item ->> '$.snippet.country' AS country,
       counts[1] AS view_count, counts[2] AS subscriber_count, counts[3] AS video_count, fetched_at AS load_ts,
       CASE WHEN coalesce(channel_id, '') = '' THEN 'no_id'
            WHEN list_count(counts) < 3 THEN 'bad_count'
            WHEN channel_name = '' THEN 'no_name'
            WHEN NOT regexp_full_match(channel_id, 'UC[A-Za-z0-9_-]+') THEN 'bad_id'
            ELSE 'ok' END AS verdict
FROM typed
