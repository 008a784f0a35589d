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
records AS (
    SELECT source_name, file_path, unnest(objects) AS record,
        (landed_at, file_path, line_number, generate_subscripts(objects, 1)) AS place
    FROM parsed
),
sent AS (
    SELECT source_name, file_path, place, entry.key AS column_name, entry.value ->> '$' AS text,
        CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(type)
            ELSE 'number'
        END AS sent_type
    FROM records, json_each(record) AS entry
    QUALIFY row_number() OVER (PARTITION BY place, entry.key ORDER BY entry.id DESC) = 1
        AND type <> 'NULL'
),
counts AS (
    SELECT 'orders' AS source_name, count(*) AS old_rows, count(COLUMNS('^[^_]'))
    FROM bronze_orders
    UNION ALL BY NAME
    SELECT 'order_lines' AS source_name, count(*) AS old_rows, count(COLUMNS('^[^_]'))
    FROM bronze_order_lines
    UNION ALL BY NAME
    SELECT 'customers' AS source_name, count(*) AS old_rows, count(COLUMNS('^[^_]'))
    FROM bronze_customers
    UNION ALL BY NAME
    SELECT 'products' AS source_name, count(*) AS old_rows, count(COLUMNS('^[^_]'))
    FROM bronze_products
    UNION ALL BY NAME
    SELECT 'clickstream' AS source_name, count(*) AS old_rows, count(COLUMNS('^[^_]'))
    FROM bronze_clickstream
),
declared AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (source_name, old_rows))
    INTO NAME column_name VALUE old_values
),
columns AS (
    SELECT source_name, column_name, old_values, NULL AS added_by,
        CASE
            WHEN column_name IN ('event_id', 'line_number', 'quantity', 'unit_price') THEN 'number'
            WHEN column_name = 'context' THEN 'object'
            ELSE 'string'
        END AS json_type
    FROM declared
    UNION ALL
    SELECT source_name, column_name, 0, arg_min(file_path, place), arg_min(sent_type, place)
    FROM sent ANTI JOIN declared USING (source_name, column_name)
    GROUP BY ALL
),
judged AS (
    SELECT *, sent_type = json_type AND CASE
            WHEN added_by IS NOT NULL OR sent_type IS NULL THEN true
            WHEN column_name IN ('event_id', 'line_number', 'quantity')
                THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
            WHEN column_name = 'event_ts' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL
            ELSE true
        END AS fits
    FROM columns LEFT JOIN sent USING (source_name, column_name)
),
sizes AS (
    SELECT source_name, old_rows + count(place) AS row_count
    FROM counts LEFT JOIN records USING (source_name)
    GROUP BY source_name, old_rows
)
SELECT source_name, column_name, json_type, added_by, row_count,
    min(old_values) + count(*) FILTER (fits) AS filled_rows,
    count(*) FILTER (NOT fits) AS aside_rows
FROM judged JOIN sizes USING (source_name)
GROUP BY ALL
