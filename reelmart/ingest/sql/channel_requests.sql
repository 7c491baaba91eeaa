-- Every id that a channel response was asked for.
SELECT run_id, batch_no, response_id, document IS NOT NULL AS usable, channel_id
FROM (SELECT *, unnest(string_split(requested_ids, ',')) AS channel_id FROM ${channel_responses})
WHERE channel_id <> ''
