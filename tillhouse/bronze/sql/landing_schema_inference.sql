WITH pieces AS (
    SELECT source_name, file_path, landed_at, 0 AS line_number, body AS text
    FROM landing_files
    WHERE file_format = 'json'
    UNION ALL
    SELECT source_name, file_path, landed_at, generate_subscripts(lines, 1), unnest(lines)
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landing_files)
    WHERE file_format = 'jsonl'
),
parsed AS (
    SELECT *,
        CASE
            WHEN NOT json_valid(text) THEN NULL
            WHEN json_type(text) = 'OBJECT' THEN [CAST(text AS JSON)]
            WHEN json_type(text) = 'ARRAY' AND line_number = 0
                AND list_has_all(['OBJECT'], json_type(text, '$[*]'))
                THEN json_extract(text, '$[*]')
        END AS objects
    FROM pieces
),
records AS (SELECT source_name, file_path, landed_at, unnest(objects) AS record FROM parsed),
fields AS (
    SELECT source_name, file_path, landed_at, entry.key AS field_name, entry.type
    FROM (SELECT *, row_number() OVER () AS number FROM records), json_each(record) AS entry
    QUALIFY row_number() OVER (PARTITION BY number, entry.key ORDER BY entry.id DESC) = 1
)
SELECT
    source_name,
    field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS record_count,
    count(DISTINCT file_path) AS file_count,
    min(landed_at) AS first_landed_at,
    count(*) OVER (PARTITION BY source_name, field_name) > 1 AS conflicting
FROM fields
WHERE type <> 'NULL'
GROUP BY 1, 2, 3
