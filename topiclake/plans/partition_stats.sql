-- Per topic partition: stored rows, then records counted once per position.
WITH logs AS (SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM text_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM simple_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM message_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM person_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM order_records),
positions AS (
    SELECT topic, "partition", "offset", count(*) AS copies,
           bool_or(key IS NULL) AS null_key, bool_or(value IS NULL) AS null_value,
           min("timestamp") AS ts
    FROM logs GROUP BY topic, "partition", "offset")
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       count(*) FILTER (WHERE null_key) AS null_keys, count(*) FILTER (WHERE null_value) AS null_values,
       min("offset") AS min_offset, max("offset") AS max_offset, timezone('UTC', min(ts)) AS min_timestamp, timezone('UTC', max(ts)) AS max_timestamp
FROM positions
GROUP BY topic, "partition"
