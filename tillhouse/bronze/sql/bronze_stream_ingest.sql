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
records AS (SELECT source_name, file_path, landed_at, unnest(objects) AS record FROM parsed)
SELECT
    try_cast(record ->> 'event_id' AS BIGINT) AS event_id,
    record ->> 'visitor_id' AS visitor_id,
    record ->> 'customer_id' AS customer_id,
    try_cast(record ->> 'event_ts' AS TIMESTAMPTZ) AS event_ts,
    record ->> 'event_type' AS event_type,
    record ->> 'product_id' AS product_id,
    record ->> 'order_id' AS order_id,
    record ->> 'channel' AS channel,
    record ->> 'search_text' AS search_text,
    record ->> '$.context.device' AS device,
    record ->> '$.context.page_path' AS page_path,
    file_path
FROM records
WHERE source_name = 'clickstream'
