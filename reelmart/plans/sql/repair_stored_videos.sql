-- The stored videos with lost fields restored from their payloads, and placeholders replaced by fetched details.
WITH real_fetches AS (
    FROM video_fetches
    WHERE view_count >= 0 AND NOT coalesce(view_count = 0 AND duration_raw = 'PT0S' AND category_id IS NULL, false)
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetch_id) = 1
), detailed AS (
    SELECT v.video_id, v.channel_id, v.published_at, v.title, v.raw_payload, true AS got_details,
           f.* EXCLUDE (fetch_id, video_id, channel_id, published_at, title, raw_payload)
    FROM raw_videos v JOIN real_fetches f USING (video_id)
    WHERE v.view_count = 0 AND v.duration_raw = 'PT0S' AND v.category_id IS NULL
), merged AS (
    SELECT *, false AS got_details FROM raw_videos ANTI JOIN detailed USING (video_id)
    UNION ALL BY NAME FROM detailed
), opened AS (
    SELECT *, item ->> '$.snippet.channelId' AS old_channel, ${time_of_item} AS old_time,
           item ->> '$.snippet.title' AS old_title
    FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS item FROM merged)
)
SELECT * EXCLUDE (got_details, item, old_channel, old_time, old_title) REPLACE (
           coalesce(channel_id, old_channel) AS channel_id, coalesce(published_at, old_time) AS published_at,
           coalesce(title, old_title) AS title
       ),
       list_filter([
           CASE WHEN channel_id IS NULL AND old_channel IS NOT NULL THEN 'channel_id' END,
           CASE WHEN published_at IS NULL AND old_time IS NOT NULL THEN 'published_at' END,
           CASE WHEN title IS NULL AND old_title IS NOT NULL THEN 'title' END,
           CASE WHEN got_details THEN 'details' END
       ], lambda repair: repair IS NOT NULL) AS repairs
FROM opened
