-- The person and order logs compacted: per topic and key, the record with greatest offset, then partition.
WITH logs AS (
    SELECT topic, key, "partition", "offset", "timestamp", value FROM person_records WHERE key IS NOT NULL
    UNION ALL
    SELECT topic, key, "partition", "offset", "timestamp", value FROM order_records WHERE key IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM logs)
SELECT topic, decode(key) AS key, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM ranked
WHERE rn = 1
