-- The last detail item of each run and video, typed.
SELECT * EXCLUDE (has_topics, topics_json) FROM ${last_details}
