-- The stored videos and the first arrival of each unseen one.
FROM raw_videos UNION ALL BY NAME FROM ${insert_new_videos}
