-- The pairs of topics on at least two videos, by brute force.
WITH mentions AS (SELECT video_id, topic, count(*) OVER (PARTITION BY topic) AS videos FROM ${topic_mentions})
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS videos_both, a.videos AS videos_a, b.videos AS videos_b,
       count(*) * (SELECT count(DISTINCT video_id) FROM mentions) / (a.videos * b.videos) AS lift
FROM mentions a JOIN mentions b ON a.video_id = b.video_id AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.videos, b.videos
HAVING count(*) > 1
