-- The clean model of whatever the enclosing statement calls video_rows.
SELECT video_id, channel_id, published_at, trim(title, ' ') AS title, view_count, like_count, comment_count,
       dislike_count, favorite_count,
       ${seconds_of_duration} AS duration_seconds,
       duration_raw AS duration_original,
       CASE WHEN has_caption THEN 1 ELSE 0 END AS has_subtitles,
       CASE WHEN view_count > 0 THEN like_count::DOUBLE / view_count ELSE 0 END AS like_ratio,
       CASE WHEN like_count > 0 THEN dislike_count::DOUBLE / like_count ELSE 0 END AS dislike_ratio,
       list_filter(hosts, lambda host, place: list_position(hosts, host) = place) AS topic_domains,
       category_id, links AS topic_categories_raw, load_ts
FROM (
    SELECT *, list_transform(links, lambda topic: ${host_of_topic}) AS hosts
    FROM (SELECT *, ${links_of_video} AS links FROM video_rows)
)
WHERE channel_id IS NOT NULL AND published_at IS NOT NULL AND view_count >= 0
  AND regexp_full_match(trim(title, ' '), '[\x09-\x0D\x20-\x7E\x{0410}-\x{044F}]+')
