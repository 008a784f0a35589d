WITH profiled (table_name, column_name) AS (
    SELECT 'bronze_orders', unnest([
        'order_id', 'customer_id', 'order_timestamp', 'order_status'
    ])
    UNION ALL SELECT 'bronze_order_lines', unnest([
        'order_id', 'line_number', 'product_id', 'quantity', 'unit_price'
    ])
    UNION ALL SELECT 'bronze_customers', unnest([
        'customer_id', 'customer_name', 'country', 'customer_segment', 'email'
    ])
    UNION ALL SELECT 'bronze_products', unnest([
        'product_id', 'product_name', 'category', 'subcategory', 'description'
    ])
    UNION ALL SELECT 'bronze_clickstream', unnest([
        'event_id', 'visitor_id', 'customer_id', 'event_ts', 'event_type', 'product_id',
        'order_id', 'channel', 'search_text', 'context.device', 'context.page_path'
    ])
),
-- Values are compared as text, in which -0.0 and 0.0 would differ.
lines AS (
    SELECT * REPLACE (if(unit_price = 0, 0, unit_price) AS unit_price) FROM bronze_order_lines
),
records (table_name, record) AS (
    SELECT 'bronze_orders', to_json(bronze_orders) FROM bronze_orders
    UNION ALL SELECT 'bronze_order_lines', to_json(lines) FROM lines
    UNION ALL SELECT 'bronze_customers', to_json(bronze_customers) FROM bronze_customers
    UNION ALL SELECT 'bronze_products', to_json(bronze_products) FROM bronze_products
    UNION ALL SELECT 'bronze_clickstream', to_json(bronze_clickstream) FROM bronze_clickstream
),
value_counts AS (
    SELECT
        table_name,
        column_name,
        column_name NOT IN ('line_number', 'quantity', 'unit_price', 'event_id', 'event_ts')
            AS is_text,
        record ->> ('$.' || column_name) AS value,
        count(record) AS copies
    FROM profiled LEFT JOIN records USING (table_name)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    CAST(sum(copies) AS BIGINT) AS row_count,
    CAST(sum(if(value IS NULL, copies, 0)) AS BIGINT) AS null_count,
    count(value) AS distinct_count,
    max(if(value IS NULL, 0, copies)) AS top_value_rows,
    CAST(sum(if(trim(value, ' ') = '', copies, 0)) FILTER (is_text) AS BIGINT) AS blank_count,
    CAST(max(length(value)) FILTER (is_text) AS INTEGER) AS max_length
FROM value_counts
GROUP BY table_name, column_name
