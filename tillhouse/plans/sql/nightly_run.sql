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
all_orders AS (
    SELECT * FROM bronze_orders
    UNION ALL
    SELECT record ->> 'order_id', record ->> 'customer_id', record ->> 'order_timestamp',
        record ->> 'order_status', TIMESTAMPTZ 'infinity', file_path
    FROM records
    WHERE source_name = 'orders'
),
latest_orders AS (
    SELECT *,
        try_cast(regexp_extract(order_timestamp, '^\d{4}-\d{2}-\d{2}') AS DATE) AS order_date
    FROM all_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingested_at DESC, _source_file DESC,
            customer_id DESC, order_timestamp DESC, order_status DESC
    ) = 1
),
merged_orders AS (
    SELECT * FROM latest_orders
    UNION ALL
    SELECT * FROM silver_orders ANTI JOIN latest_orders USING (order_id)
),
merged_customers AS (
    SELECT customer_id FROM silver_customers
    UNION SELECT customer_id FROM bronze_customers
    UNION SELECT record ->> 'customer_id' FROM records WHERE source_name = 'customers'
),
loaded AS (
    SELECT source_name FROM records
    WHERE source_name IN ('orders', 'customers', 'products', 'clickstream')
),
filled AS (
    SELECT source_name FROM loaded
    UNION SELECT 'orders' FROM bronze_orders
    UNION SELECT 'customers' FROM bronze_customers
    UNION SELECT 'products' FROM bronze_products
    UNION SELECT 'clickstream' FROM bronze_clickstream
),
figures AS (
    SELECT
        (SELECT count(*) FROM filled) = 4 AS bronze_passed,
        (SELECT count(*) FROM merged_orders) AS order_rows,
        (SELECT count(*) FROM merged_orders ANTI JOIN merged_customers USING (customer_id))
            AS orphans,
        count(*) > 0 AND EXISTS (SELECT * FROM silver_products) AS gold_passed,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS total_customers,
        sum(quantity * unit_price) AS total_revenue
    FROM silver_order_lines JOIN merged_orders USING (order_id)
)
SELECT
    CASE
        WHEN NOT bronze_passed THEN 'bronze'
        WHEN orphans > 0 THEN 'silver'
        WHEN NOT gold_passed THEN 'gold'
    END AS failed_gate,
    (SELECT count(*) FROM loaded) AS ingested_rows,
    if(bronze_passed, order_rows, NULL) AS order_rows,
    if(bronze_passed, orphans, NULL) AS orphan_orders,
    if(failed_gate IS NULL, total_orders, NULL) AS total_orders,
    if(failed_gate IS NULL, total_customers, NULL) AS total_customers,
    if(failed_gate IS NULL, total_revenue, NULL) AS total_revenue
FROM figures
