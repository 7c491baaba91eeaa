-- The opened detail responses.
WITH landed AS (FROM detail_pages) FROM ${opened_responses}
