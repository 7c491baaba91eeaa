-- The last lookup line of each category id, with what is derived from it.
WITH lines AS (
    SELECT *,
           list_position(
               ['Entertainment', 'Sports & Gaming', 'Education & News', 'Lifestyle', 'Content Creation'], category_group
           ) AS group_place,
           list_position(['10', '20', '17', '23', '24'], category_id) AS top_place
    FROM video_categories
    QUALIFY line_no = max(line_no) OVER (PARTITION BY category_id)
)
SELECT category_id, category_name, category_group,
       (is_active IS NOT DISTINCT FROM 'TRUE')::INTEGER AS is_active_flag,
       priority AS display_priority,
       coalesce(group_place, 6) AS group_priority,
       (coalesce(group_place, 6) <= 2)::INTEGER AS is_mainstream_flag,
       (top_place IS NOT NULL)::INTEGER AS is_top_category_flag,
       coalesce(['Music', 'Gaming', 'Sports', 'Comedy', 'Entertainment'][top_place], category_name) AS short_name,
       regexp_extract(category_name, '^[^/]*') AS primary_topic,
       strlen(category_name) < 20 AS is_short_name,
       TIMESTAMP '2026-05-01' AS updated_at
FROM lines
