-- The channel table after the storable items of the landed responses.
WITH writes AS (
    SELECT *, 0 AS turn FROM raw_channels
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY load_ts, response_id, item_no) AS turn
    FROM ${channel_items}
    WHERE verdict = 'ok'
)
FROM ${merged_channels}
