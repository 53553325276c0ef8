-- Non-null record keys found in two or more partitions of a topic.
WITH logs AS (SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM text_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM simple_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM message_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM person_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM order_records)
SELECT topic, decode(key) AS key, CAST(count(DISTINCT "partition") AS INTEGER) AS partitions
FROM logs
WHERE key IS NOT NULL
GROUP BY topic, key
HAVING count(DISTINCT "partition") > 1
