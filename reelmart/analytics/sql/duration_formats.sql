-- Each video's duration in every style.
SELECT video_id, seconds,
       ((seconds * 200 + 60) // 120) / 100 AS minutes,
       ((seconds * 200 + 3600) // 7200) / 100 AS hours,
       ((seconds * 20 + 3600) // 7200) / 10 AS hours_short,
       CASE WHEN h > 0 THEN printf('%d:%02d:%02d', h, m, s) ELSE printf('%d:%02d', m, s) END AS human,
       CASE WHEN h > 0 THEN printf('%dh %dm', h, m) WHEN m > 0 THEN printf('%dm %ds', m, s)
            ELSE printf('%ds', s) END AS human_short
FROM (
    SELECT *, seconds // 3600 AS h, seconds // 60 % 60 AS m, seconds % 60 AS s
    FROM (SELECT video_id, ${seconds_of_duration} AS seconds FROM raw_videos)
)
