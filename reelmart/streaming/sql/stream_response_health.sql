-- The responses of each feed and hour by what became of them.
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 200 AND json_type(document) IS DISTINCT FROM 'OBJECT') AS unreadable,
       count(*) FILTER (json_type(document) = 'OBJECT' AND len(items) = 0) AS empty,
       sum(len(items))::BIGINT AS item_count
FROM ${all_responses}
GROUP BY ALL
