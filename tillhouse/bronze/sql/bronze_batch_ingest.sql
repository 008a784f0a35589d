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
shown (source_name, id_path, detail_path) AS (
    VALUES
        ('orders', '$.order_id', '$.order_timestamp'),
        ('customers', '$.customer_id', '$.customer_name'),
        ('products', '$.product_id', '$.product_name'),
        ('clickstream', '$.event_id', '$.context.page_path')
)
SELECT source_name, file_path, record ->> id_path AS record_id, record ->> detail_path AS detail
FROM records JOIN shown USING (source_name)
