-- The clean videos from two days before 2026-05-01 on that have 1000 likes.
SELECT video_id, channel_id, title, published_at::DATE AS published_date, published_at, category_id, category_name,
       view_count AS views_day_1, like_count AS likes_day_1, comment_count AS comments_day_1,
       dislike_count AS dislikes_day_1, duration_seconds, has_subtitles, topic_domains, load_ts,
       like_ratio AS like_ratio_day_1, dislike_ratio AS dislike_ratio_day_1, 'viral' AS popularity_tier_day_1
FROM ${clean_videos} videos LEFT JOIN ${dim_categories} categories USING (category_id)
WHERE like_count >= 1000 AND published_at >= TIMESTAMP '2026-04-29'
