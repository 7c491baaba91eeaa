-- Each channel's last count of every week from Sunday, against its previous week.
WITH weekly AS (
    SELECT channel_id, load_ts::DATE - dayofweek(load_ts)::INTEGER AS week_start,
           first(subscriber_count ORDER BY load_ts DESC, fetch_id) AS subscribers
    FROM channel_fetches
    WHERE regexp_full_match(channel_id, 'UC[A-Za-z0-9_-]+') AND subscriber_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, ((week_start - lag(week_start) OVER weeks) // 7)::INTEGER AS weeks_since,
       subscribers - lag(subscribers) OVER weeks AS change,
       CASE WHEN subscribers > change THEN 100 * change::DOUBLE / (subscribers - change) END AS change_percent
FROM weekly
WINDOW weeks AS (PARTITION BY channel_id ORDER BY week_start)
