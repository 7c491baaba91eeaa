WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT kind, id, row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS first_word
    FROM split
), following AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM numbered
), widths AS (
    SELECT DISTINCT least(n_words, 13) AS width FROM numbered WHERE kind = 'item'
), windows AS (
    SELECT kind, id, width, first_word, array_to_string(run[:width], ' ') AS phrase
    FROM following JOIN widths ON width <= len(run) WHERE kind = 'document' OR width = least(n_words, 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.first_word, d.first_word + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE kind = 'document'
