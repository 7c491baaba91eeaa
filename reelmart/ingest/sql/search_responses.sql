-- The opened search responses.
WITH landed AS (FROM search_pages) FROM ${opened_responses}
