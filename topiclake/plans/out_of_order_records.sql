-- Records whose create time is below the greatest create time at smaller offsets of their partition.
WITH logs AS (SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM text_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM simple_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM message_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM person_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM order_records),
records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM logs),
seen AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM records)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", epoch_us(prev_max) - epoch_us("timestamp") AS behind_us
FROM seen
WHERE "timestamp" < prev_max
