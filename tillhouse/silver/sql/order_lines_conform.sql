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
delivered AS (
    SELECT
        file_path,
        record ->> 'order_id' AS order_id,
        record ->> 'product_id' AS product_id,
        record ->> 'line_number' AS line_text,
        coalesce(record ->> 'quantity', record ->> 'qty') AS quantity_text,
        coalesce(record ->> 'unit_price', record ->> 'price') AS price_text
    FROM records
    WHERE source_name = 'order_lines'
)
SELECT
    file_path,
    order_id,
    if(regexp_full_match(line_text, ' *[+-]?\d+ *'), try_cast(line_text AS BIGINT), NULL)
        AS line_number,
    product_id,
    if(regexp_full_match(quantity_text, ' *[+-]?\d+ *'), try_cast(quantity_text AS BIGINT), NULL)
        AS quantity,
    if(isfinite(try_cast(price_text AS DOUBLE)), try_cast(price_text AS DOUBLE), NULL)
        AS unit_price,
    concat_ws(
        ',',
        CASE WHEN line_text IS NOT NULL AND line_number IS NULL THEN 'line_number' END,
        CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
        CASE WHEN price_text IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END
    ) AS failed_columns
FROM delivered
