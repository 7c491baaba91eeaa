-- The channel table after the accepted waiting rows.
WITH writes AS (
    SELECT *, 0 AS turn FROM raw_channels
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY fetch_id) AS turn FROM ${conform_channels} WHERE accepted
)
FROM ${merged_channels}
