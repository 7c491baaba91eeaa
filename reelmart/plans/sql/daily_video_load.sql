-- The stored videos, and the first storable search item of each unseen one with its details.
SELECT *, false AS is_new FROM raw_videos
UNION ALL
SELECT video_id, channel_id, published_at, title, coalesce(view_count, 0), coalesce(like_count, 0),
       coalesce(comment_count, 0), coalesce(dislike_count, 0), coalesce(favorite_count, 0),
       coalesce(duration_raw, 'PT0S'), coalesce(has_caption, false),
       CASE WHEN has_topics THEN topics_json ELSE '[]' END, category_id, load_ts, raw_payload, true
FROM ${search_hits} hits
JOIN ${found_in_runs} verdicts USING (run_id, video_id)
LEFT JOIN ${last_details} details USING (run_id, video_id)
WHERE NOT is_held AND video_id NOT IN (SELECT video_id FROM raw_videos)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY load_ts, response_id, item_no) = 1
