-- Each channel's periods with one name and country, found as islands of consecutive rows.
WITH observed AS (
    FROM ${conform_channels} WHERE accepted QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY channel_id, load_ts)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY load_ts)
              - row_number() OVER (PARTITION BY channel_id, channel_name, country ORDER BY load_ts) AS island
    FROM observed
), periods AS (
    SELECT channel_id, channel_name, country, island, min(load_ts) AS valid_from, count(*) AS observations
    FROM islands
    GROUP BY ALL
)
SELECT channel_id, (row_number() OVER in_turn)::INTEGER AS version, channel_name, country, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, valid_to IS NULL AS is_current, observations
FROM periods
WINDOW in_turn AS (PARTITION BY channel_id ORDER BY valid_from)
