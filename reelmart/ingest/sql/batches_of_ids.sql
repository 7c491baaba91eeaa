-- Batches of 50 of whatever the enclosing statement calls ids.
SELECT (place + 49) // 50 AS batch_no, count(*)::INTEGER AS id_count, string_agg(id, ',' ORDER BY id) AS id_list
FROM (SELECT id, row_number() OVER (ORDER BY id) AS place FROM ids)
GROUP BY ALL
