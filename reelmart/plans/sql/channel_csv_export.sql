-- The channels, unchanged and numbered by name.
SELECT *, row_number() OVER (ORDER BY channel_name, channel_id) AS export_position FROM raw_channels
