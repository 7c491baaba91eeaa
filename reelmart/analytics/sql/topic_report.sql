-- The videos of each topic.
SELECT topic, ${host_of_topic} AS host, count(*) AS video_count, count(DISTINCT channel_id) AS channel_count,
       coalesce(sum(view_count) FILTER (view_count >= 0), 0)::BIGINT AS total_views
FROM ${topic_mentions}
GROUP BY topic
