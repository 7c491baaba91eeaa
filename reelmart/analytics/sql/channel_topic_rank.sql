-- Twenty plain iterations of PageRank over the links in both directions.
WITH RECURSIVE weights AS (
    SELECT {'kind': 'channel', 'node': channel_id} AS channel, {'kind': 'topic', 'node': topic} AS subject,
           count(*) AS weight
    FROM ${topic_mentions}
    WHERE channel_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share,
           count(DISTINCT source) OVER () AS nodes
    FROM (FROM weights UNION ALL SELECT subject, channel, weight FROM weights) both_ways (source, target, weight)
), scores (iteration, source, score) AS (
    SELECT DISTINCT 0, source, 1 / nodes FROM links
    UNION ALL
    SELECT iteration + 1, target, 0.15 / nodes + 0.85 * sum(score * share)
    FROM scores JOIN links USING (source)
    WHERE iteration < 20
    GROUP BY iteration, target, nodes
)
SELECT source.kind, source.node, score FROM scores WHERE iteration = 20
