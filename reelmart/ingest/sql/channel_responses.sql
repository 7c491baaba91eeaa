-- The opened channel responses.
WITH landed AS (FROM channel_pages) FROM ${opened_responses}
