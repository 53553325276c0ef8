-- Records per topic by the last '__TypeId__' header, null when absent.
WITH logs AS (SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM text_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM simple_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM message_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM person_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM order_records),
records AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, headers FROM logs),
typed AS (
    SELECT topic, list_filter(coalesce(headers, []), lambda h: h.key = '__TypeId__') AS found FROM records)
SELECT topic, CASE WHEN len(found) > 0 THEN decode(found[-1].value) END AS type_id, count(*) AS records
FROM typed
GROUP BY ALL
