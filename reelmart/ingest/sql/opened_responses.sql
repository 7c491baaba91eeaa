-- The responses that the enclosing statement calls landed, once each, with the document and items of usable ones.
SELECT *, coalesce(json_extract(document, '$.items[*]'), []) AS items
FROM (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM landed
)
