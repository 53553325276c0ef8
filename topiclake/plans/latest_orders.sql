-- Latest order per record key: null keys skipped, bad records ignored, a null value removes the key.
WITH raw AS (
    SELECT decode(key) AS key, "partition", "offset", "timestamp", value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE decode(value) END AS txt0
    FROM order_records),
valid_json AS (
    SELECT *, CASE WHEN json_valid(txt0) THEN txt0 END AS vtxt FROM raw),
typed AS (
    SELECT *, CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS txt FROM valid_json),
checked AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'tombstone'
                WHEN txt IS NULL THEN 'bad'
                WHEN ((json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647) OR (json_type(txt, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.id'), '[0-9]+') AND TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) <= 2147483647)) AND (json_type(txt, '$.personId') IS NULL OR json_type(txt, '$.personId') = 'NULL' OR (json_type(txt, '$.personId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$.personId') AS BIGINT) BETWEEN -2147483648 AND 2147483647) OR (json_type(txt, '$.personId') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.personId'), '[0-9]+') AND TRY_CAST(json_extract_string(txt, '$.personId') AS HUGEINT) <= 2147483647)) AND coalesce(json_type(txt, '$.name'), 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(json_type(txt, '$.description'), 'NULL') IN ('VARCHAR', 'NULL') THEN 'upsert'
                ELSE 'bad' END AS kind
    FROM typed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM checked WHERE kind <> 'bad' AND key IS NOT NULL)
SELECT key, CASE WHEN json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN CAST(TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) AS INTEGER) END AS order_id, json_extract_string(txt, '$.name') AS name,
       json_extract_string(txt, '$.description') AS description, CASE WHEN json_type(txt, '$.personId') IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN CAST(TRY_CAST(json_extract_string(txt, '$.personId') AS HUGEINT) AS INTEGER) END AS person_id, "partition", "offset"
FROM ranked
WHERE rn = 1 AND kind = 'upsert'
