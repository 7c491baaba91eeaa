-- Each video's views by age, from its snapshots.
WITH snapshots AS (
    SELECT video_id, epoch_us(load_ts) - epoch_us(published_at) - 86400000000 AS past_one_day,
           arg_min(view_count, fetch_id) AS seen
    FROM video_fetches
    WHERE view_count >= 0 AND load_ts >= published_at
    GROUP BY ALL
), per_video AS (
    SELECT video_id, count(*) AS snapshots, arg_min(seen, past_one_day) AS first_views,
           arg_max(seen, past_one_day) AS last_views, max(speed) AS peak_views_per_hour,
           max({'age': past_one_day, 'seen': seen}) FILTER (past_one_day <= 0) AS below,
           min({'age': past_one_day, 'seen': seen}) FILTER (past_one_day > 0) AS above
    FROM (
        SELECT *, 3.6e9 * (seen - lag(seen) OVER aging) / (past_one_day - lag(past_one_day) OVER aging) AS speed
        FROM snapshots
        WINDOW aging AS (PARTITION BY video_id ORDER BY past_one_day)
    )
    GROUP BY video_id
)
SELECT video_id, snapshots, first_views, last_views,
       CASE WHEN below.age = 0 THEN below.seen
            ELSE (below.seen::DOUBLE * above.age - above.seen::DOUBLE * below.age) / (above.age - below.age)
       END AS views_at_24h,
       peak_views_per_hour
FROM per_video
