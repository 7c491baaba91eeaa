-- The last detail item of each run and video, typed and with its topics as delivered.
WITH last_items AS (
    SELECT run_id, video_id, item,
           list_transform(
               json_extract_string(item, ['$.statistics.viewCount', '$.statistics.likeCount',
                   '$.statistics.commentCount', '$.statistics.dislikeCount', '$.statistics.favoriteCount']),
               lambda digits: ${count_of_text}
           ) AS counts
    FROM ${detail_items}
    WHERE video_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_id, video_id ORDER BY fetched_at DESC, response_id DESC, item_no DESC
    ) = 1
)
SELECT run_id, video_id, counts[1] AS view_count, counts[2] AS like_count, counts[3] AS comment_count,
       counts[4] AS dislike_count, counts[5] AS favorite_count,
       coalesce(item ->> '$.contentDetails.duration', 'PT0S') AS duration_raw,
       coalesce((item ->> '$.contentDetails.caption') ILIKE 'true', false) AS has_caption,
       item ->> '$.snippet.categoryId' AS category_id,
       [link ->> '$' FOR link IN json_extract(item, '$.topicDetails.topicCategories[*]')
        IF json_type(link) = 'VARCHAR'] AS topics,
       list_count(counts) < 5 AS malformed,
       (item ->> '$.topicDetails.topicCategories') IS NOT NULL AS has_topics,
       (item -> '$.topicDetails.topicCategories')::VARCHAR AS topics_json
FROM last_items
