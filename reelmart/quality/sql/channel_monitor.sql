-- The state of the channel table.
SELECT count(*) AS total_channels, count(DISTINCT country) AS unique_countries,
       count(*) - count(nullif(channel_name, '')) AS channels_without_name, max(load_ts) AS last_updated,
       coalesce(avg(subscriber_count), 0) AS avg_subscribers
FROM raw_channels
