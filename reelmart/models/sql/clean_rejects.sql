-- The stored videos that break a rule of the clean model.
WITH scanned AS (
    SELECT *, nullif(regexp_extract(title, '[^\x09-\x0D\x20-\x7E\x{0410}-\x{044F}]'), '') AS bad_character
    FROM raw_videos
), judged AS (
    SELECT video_id,
           list_filter([
               CASE WHEN channel_id IS NULL THEN 'no_channel' END,
               CASE WHEN published_at IS NULL THEN 'no_published_at' END,
               CASE WHEN coalesce(view_count, -1) < 0 THEN 'bad_views' END,
               CASE WHEN coalesce(trim(title, ' '), '') = '' THEN 'no_title' END,
               CASE WHEN bad_character IS NOT NULL THEN 'title_characters' END
           ], lambda reason: reason IS NOT NULL) AS reasons,
           unicode(bad_character) AS first_bad_code_point
    FROM scanned
)
FROM judged WHERE len(reasons) > 0
