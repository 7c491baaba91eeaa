-- Each video once for every search term among the words of its title.
WITH words AS (
    SELECT video_id, unnest(regexp_extract_all(title, '[\pL\p{Nd}_]+')) AS word FROM raw_videos
)
FROM raw_videos JOIN (
    SELECT DISTINCT video_id, lower(word) AS term
    FROM words
    WHERE strlen(word) = length(word)
      AND lower(word) IN ('news', 'health', 'technology', 'music', 'movies', 'anime', 'sports', 'education',
                          'cosmetics', 'travel', 'cooking', 'fitness', 'vlog', 'gaming')
) terms USING (video_id)
