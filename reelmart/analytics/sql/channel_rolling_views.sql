-- Each channel day against all earlier days of the channel.
WITH days AS (
    SELECT channel_id, published_at::DATE AS published_date, sum(view_count)::BIGINT AS day_views, count(*) AS videos
    FROM ${clean_videos}
    GROUP BY ALL
)
SELECT this.channel_id, this.published_date, this.day_views,
       (sum(past.day_views) FILTER (this.published_date - past.published_date < 7))::BIGINT AS views_7d,
       (sum(past.day_views) FILTER (this.published_date - past.published_date < 28))::BIGINT AS views_28d,
       (sum(past.videos) FILTER (this.published_date - past.published_date < 28))::BIGINT AS videos_28d,
       sum(past.day_views)::BIGINT AS cumulative_views
FROM days this JOIN days past ON past.channel_id = this.channel_id AND past.published_date <= this.published_date
GROUP BY ALL
