-- The category mart, numbered by views.
SELECT row_number() OVER (
           ORDER BY total_views DESC, published_date, category_name NULLS LAST, category_group NULLS LAST
       ) AS position,
       category_name, category_group, published_date, video_count, total_views
FROM ${category_daily}
