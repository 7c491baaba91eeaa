-- The opened responses of the three feeds.
SELECT 'search' AS source, * FROM ${search_responses}
UNION ALL BY NAME SELECT 'detail' AS source, * FROM ${detail_responses}
UNION ALL BY NAME SELECT 'channel' AS source, * FROM ${channel_responses}
