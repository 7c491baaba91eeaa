-- Each video once for every topic that it has.
SELECT DISTINCT video_id, channel_id, view_count, topic
FROM (SELECT *, unnest(${links_of_video}) AS topic FROM raw_videos)
WHERE topic <> ''
