-- The rows that the enclosing statement calls writes, applied by their turn. A stored row has turn 0.
SELECT channel_id, channel_name, description, first_value(published_at) OVER in_turn AS published_at, country,
       view_count, subscriber_count, video_count, load_ts,
       CASE WHEN turn = 0 THEN 'kept' WHEN min(turn) OVER in_turn = 0 THEN 'updated' ELSE 'inserted' END AS action
FROM writes
WINDOW in_turn AS (PARTITION BY channel_id ORDER BY turn)
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY load_ts DESC, turn) = 1
