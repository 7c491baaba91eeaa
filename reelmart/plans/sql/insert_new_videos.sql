-- The first arrival of each waiting video that isn't stored.
SELECT DISTINCT * FROM video_fetches
WHERE fetch_id IN (SELECT min(fetch_id) FROM video_fetches GROUP BY video_id)
  AND video_id NOT IN (SELECT video_id FROM raw_videos)
