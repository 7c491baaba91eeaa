-- Each search item with the last of all detail items that followed within an hour.
WITH details AS (
    SELECT *, item ->> '$.snippet.categoryId' AS category_id,
           item ->> '$.statistics.viewCount' AS views_text, item ->> '$.statistics.likeCount' AS likes_text
    FROM ${detail_items}
), last_in_time AS (
    SELECT hits.*, details.video_id IS NOT NULL AS has_match, category_id,
           list_transform([views_text, likes_text], lambda digits: ${count_of_text}) AS counts
    FROM ${search_hits} hits
    LEFT JOIN details ON details.run_id = hits.run_id AND details.video_id = hits.video_id
                     AND fetched_at BETWEEN load_ts AND load_ts + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY hits.response_id, hits.item_no
        ORDER BY fetched_at DESC, details.response_id DESC, details.item_no DESC
    ) = 1
)
SELECT response_id, item_no, run_id, video_id, has_match AS matched, counts[1] AS view_count, counts[2] AS like_count,
       category_id
FROM last_in_time
