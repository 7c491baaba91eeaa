-- The member paths of response items, two levels deep.
WITH listed AS (
    SELECT source, fetched_at, item, row_number() OVER () AS item_id, count(*) OVER (PARTITION BY source) AS all_items
    FROM (SELECT source, fetched_at, unnest(items) AS item FROM ${all_responses})
), members AS (
    SELECT *, json_extract(item, '/' || replace(replace(name, '~', '~0'), '/', '~1')) AS content
    FROM (SELECT *, unnest(json_keys(item)) AS name FROM listed)
), paths AS (
    SELECT *, unnest(CASE WHEN json_type(content) = 'OBJECT' THEN [name || '.' || part FOR part IN json_keys(content)]
                          ELSE [name] END) AS path
    FROM members
)
SELECT source, path, count(DISTINCT item_id) AS item_count, item_count / max(all_items) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM paths
GROUP BY source, path
