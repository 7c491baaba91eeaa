-- The first fetch at which each video reaches each tier.
SELECT video_id, tier, fetch_id, like_count, load_ts
FROM video_fetches
JOIN (VALUES ('viral', 1000), ('popular', 500), ('good_start', 100)) tiers (tier, likes) ON like_count >= likes
QUALIFY row_number() OVER (PARTITION BY video_id, tier ORDER BY fetch_id) = 1
