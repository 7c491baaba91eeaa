-- The typed channel items with their verdict.
SELECT * EXCLUDE (run_id) FROM ${channel_items}
