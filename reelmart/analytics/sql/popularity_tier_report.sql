-- The clean videos per category and popularity tier.
SELECT category_id, tier, count(*) AS video_count, count(*) / max(in_category) AS share,
       avg(like_ratio) AS avg_like_ratio, avg(dislike_ratio) AS avg_dislike_ratio
FROM (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS in_category,
           CASE WHEN like_count >= 1000 THEN 'viral' WHEN like_count >= 500 THEN 'popular'
                WHEN like_count >= 100 THEN 'good_start' ELSE 'normal' END AS tier
    FROM ${clean_videos}
)
GROUP BY category_id, tier
