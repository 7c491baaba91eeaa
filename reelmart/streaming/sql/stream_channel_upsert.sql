-- An empty channel table after the accepted waiting rows.
WITH writes AS (SELECT *, row_number() OVER (ORDER BY fetch_id) AS turn FROM ${conform_channels} WHERE accepted)
SELECT * EXCLUDE (action) FROM ${merged_channels}
