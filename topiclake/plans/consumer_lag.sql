-- Per consumer group and committed topic partition: position, log end and records still to read.
WITH commits AS (SELECT DISTINCT * FROM group_commits),
positions AS (
    SELECT group_id, topic, "partition", committed_offset
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at DESC, committed_offset DESC) AS rn
          FROM commits)
    WHERE rn = 1),
logs AS (SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM text_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM simple_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM message_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM person_records UNION ALL SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM order_records),
records AS (SELECT DISTINCT topic, "partition", "offset" FROM logs),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM records GROUP BY topic, "partition")
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset,
       (SELECT count(*) FROM records r
        WHERE r.topic = p.topic AND r."partition" = p."partition" AND r."offset" >= p.committed_offset) AS pending
FROM positions p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
