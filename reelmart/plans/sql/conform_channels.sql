-- Each distinct waiting channel row with its defaults and violations.
SELECT DISTINCT fetch_id, channel_id, channel_name, coalesce(description, '') AS description, published_at, country,
       coalesce(view_count, 0) AS view_count, coalesce(subscriber_count, 0) AS subscriber_count,
       coalesce(video_count, 0) AS video_count, load_ts,
       list_filter([
           CASE WHEN coalesce(channel_id, '') = '' THEN 'id_missing'
                WHEN NOT regexp_full_match(channel_id, 'UC[A-Za-z0-9_-]+') THEN 'id_format' END,
           CASE WHEN coalesce(channel_name, '') = '' THEN 'name_missing' END
       ], lambda rule: rule IS NOT NULL) AS violations,
       len(violations) = 0 AS accepted
FROM channel_fetches
