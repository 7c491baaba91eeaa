-- Each topic with the smallest one that it is linked to, from the transitive closure of the pairs.
WITH RECURSIVE pairs AS ${topic_pairs}, links (source, target) AS (
    SELECT topic_a, topic_b FROM pairs UNION ALL SELECT topic_b, topic_a FROM pairs
), reached (origin, topic) AS (
    SELECT topic, topic FROM ${topic_mentions} WHERE topic NOT IN (SELECT topic_b FROM pairs)
    UNION
    SELECT origin, target FROM reached JOIN links ON topic = source
)
SELECT topic, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY topic
