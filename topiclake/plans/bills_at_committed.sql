-- Bills from the records below the billing service's committed positions only.
WITH positions AS (
    SELECT topic, "partition", committed_offset
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at DESC, committed_offset DESC) AS rn
          FROM (SELECT DISTINCT * FROM group_commits) WHERE group_id = 'billing-svc')
    WHERE rn = 1),
p_committed AS (
    SELECT r.* FROM person_records r JOIN positions c
    ON c.topic = r.topic AND c."partition" = r."partition" AND r."offset" < c.committed_offset),
o_committed AS (
    SELECT r.* FROM order_records r JOIN positions c
    ON c.topic = r.topic AND c."partition" = r."partition" AND r."offset" < c.committed_offset),
p_raw AS (
    SELECT decode(key) AS key, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE decode(value) END AS txt0
    FROM p_committed),
p_json AS (
    SELECT *, CASE WHEN json_valid(txt0) THEN txt0 END AS vtxt FROM p_raw),
p_typed AS (
    SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS txt FROM p_json),
p_checked AS (
    SELECT *, CASE WHEN value IS NULL THEN 'tombstone' WHEN txt IS NULL THEN 'bad'
                   WHEN ((json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647) OR (json_type(txt, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.id'), '[0-9]+') AND TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) <= 2147483647)) AND coalesce(json_type(txt, '$.firstName'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(txt, '$.lastName'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(txt, '$.email'), 'NULL') IN ('VARCHAR', 'NULL') THEN 'upsert' ELSE 'bad' END AS kind
    FROM p_typed),
o_raw AS (
    SELECT decode(key) AS key, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE decode(value) END AS txt0
    FROM o_committed),
o_json AS (
    SELECT *, CASE WHEN json_valid(txt0) THEN txt0 END AS vtxt FROM o_raw),
o_typed AS (
    SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS txt FROM o_json),
o_checked AS (
    SELECT *, CASE WHEN value IS NULL THEN 'tombstone' WHEN txt IS NULL THEN 'bad'
                   WHEN ((json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647) OR (json_type(txt, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.id'), '[0-9]+') AND TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) <= 2147483647)) AND (json_type(txt, '$.personId') IS NULL OR json_type(txt, '$.personId') = 'NULL' OR (json_type(txt, '$.personId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$.personId') AS BIGINT) BETWEEN -2147483648 AND 2147483647) OR (json_type(txt, '$.personId') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.personId'), '[0-9]+') AND TRY_CAST(json_extract_string(txt, '$.personId') AS HUGEINT) <= 2147483647)) AND coalesce(json_type(txt, '$.name'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(txt, '$.description'), 'NULL') IN ('VARCHAR', 'NULL') THEN 'upsert' ELSE 'bad' END AS kind
    FROM o_typed),
p_ids AS (
    SELECT *, CASE WHEN kind = 'upsert' THEN CASE WHEN json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN CAST(TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) AS INTEGER) END
                   WHEN regexp_full_match(key, '[0-9]{1,18}') AND CAST(key AS BIGINT) <= 2147483647
                   THEN CAST(key AS INTEGER) END AS person_id
    FROM p_checked WHERE kind <> 'bad'),
p_live AS (
    SELECT person_id, json_extract_string(txt, '$.firstName') AS first_name, json_extract_string(txt, '$.lastName') AS last_name, json_extract_string(txt, '$.email') AS email
    FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
          FROM p_ids WHERE person_id IS NOT NULL)
    WHERE rn = 1 AND kind = 'upsert'),
o_ids AS (
    SELECT *, CASE WHEN kind = 'upsert' THEN CASE WHEN json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN CAST(TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) AS INTEGER) END
                   WHEN regexp_full_match(key, '[0-9]{1,18}') AND CAST(key AS BIGINT) <= 2147483647
                   THEN CAST(key AS INTEGER) END AS order_id
    FROM o_checked WHERE kind <> 'bad'),
o_live AS (
    SELECT order_id, json_extract_string(txt, '$.name') AS name, json_extract_string(txt, '$.description') AS description, CASE WHEN json_type(txt, '$.personId') IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN CAST(TRY_CAST(json_extract_string(txt, '$.personId') AS HUGEINT) AS INTEGER) END AS person_id
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
          FROM o_ids WHERE order_id IS NOT NULL)
    WHERE rn = 1 AND kind = 'upsert')
, owned AS (
    SELECT person_id, list(struct_pack(id := order_id, name := name, description := description, person_id := person_id)
                           ORDER BY order_id) AS orders
    FROM o_live WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT p.person_id, p.first_name, p.last_name, p.email, coalesce(w.orders, []) AS orders
FROM p_live p LEFT JOIN owned w ON w.person_id = p.person_id
