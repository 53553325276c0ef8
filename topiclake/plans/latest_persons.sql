-- Latest person per record key: null keys skipped, bad records ignored, a null value removes the key.
WITH raw AS (
    SELECT decode(key) AS key, "partition", "offset", value,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL ELSE decode(value) END AS txt
    FROM person_records WHERE key IS NOT NULL),
valid_json AS (
    SELECT *, CASE WHEN json_valid(txt) THEN txt END AS vtxt FROM raw),
typed AS (
    SELECT * EXCLUDE (txt), CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt END AS txt,
           json_type(vtxt) = 'OBJECT' AS is_object
    FROM valid_json),
checked AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'tombstone'
                WHEN NOT coalesce(is_object, false) THEN 'bad'
                WHEN json_type(txt, '$.id') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(txt, '$.id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                     THEN 'upsert'
                WHEN json_type(txt, '$.id') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(txt, '$.id'), '[0-9]+')
                     AND TRY_CAST(json_extract_string(txt, '$.id') AS HUGEINT) <= 2147483647 THEN 'upsert'
                ELSE 'bad' END AS kind0
    FROM typed),
valid AS (
    SELECT *,
           CASE WHEN kind0 = 'upsert' AND (
                    coalesce(json_type(txt, '$.firstName'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(json_type(txt, '$.lastName'), 'NULL') NOT IN ('VARCHAR', 'NULL')
                 OR coalesce(json_type(txt, '$.email'), 'NULL') NOT IN ('VARCHAR', 'NULL')) THEN 'bad'
                ELSE kind0 END AS kind
    FROM checked),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM valid WHERE kind <> 'bad')
SELECT key, CAST(CAST(json_extract_string(txt, '$.id') AS HUGEINT) AS INTEGER) AS person_id,
       json_extract_string(txt, '$.firstName') AS first_name, json_extract_string(txt, '$.lastName') AS last_name,
       json_extract_string(txt, '$.email') AS email, "partition", "offset"
FROM ranked
WHERE rn = 1 AND kind = 'upsert'
