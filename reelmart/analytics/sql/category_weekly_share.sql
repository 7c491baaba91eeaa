-- Each named category's views per week, against the whole week and the week before.
WITH weekly AS (
    SELECT category_name, date_trunc('week', published_at)::DATE AS week_start, sum(view_count)::BIGINT AS total_views
    FROM ${clean_videos} videos JOIN ${dim_categories} categories USING (category_id)
    WHERE category_name IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.total_views / nullif(sum(this.total_views) OVER (PARTITION BY this.week_start), 0) AS view_share,
       coalesce(earlier.total_views, 0) AS previous_views,
       100 * (this.total_views - earlier.total_views)::DOUBLE / nullif(earlier.total_views, 0) AS change_percent
FROM weekly this
LEFT JOIN weekly earlier ON earlier.category_name = this.category_name AND earlier.week_start = this.week_start - 7
