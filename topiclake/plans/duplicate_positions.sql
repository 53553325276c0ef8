-- Positions stored more than once across the five topic logs.
WITH logs AS (SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM text_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM simple_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM message_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM person_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM order_records)
SELECT topic, "partition", "offset", count(*) AS copies
FROM logs
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
