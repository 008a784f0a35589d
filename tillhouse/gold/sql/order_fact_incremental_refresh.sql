WITH latest_orders AS (
    SELECT *,
        try_cast(regexp_extract(order_timestamp, '^\d{4}-\d{2}-\d{2}') AS DATE) AS order_date
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingested_at DESC, _source_file DESC,
            customer_id DESC, order_timestamp DESC, order_status DESC
    ) = 1
),
latest_lines AS (
    SELECT *
    FROM bronze_order_lines
    WHERE order_id IS NOT NULL AND line_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_number
        ORDER BY _ingested_at DESC, _source_file DESC,
            product_id DESC, quantity DESC, unit_price DESC
    ) = 1
),
merged_orders AS (
    SELECT * FROM latest_orders
    UNION ALL
    SELECT * FROM silver_orders ANTI JOIN latest_orders USING (order_id)
),
merged_lines AS (
    SELECT latest_lines.* FROM latest_lines JOIN silver_order_lines USING (order_id, line_number)
    UNION ALL
    SELECT * FROM latest_lines ANTI JOIN silver_order_lines USING (order_id, line_number)
    UNION ALL
    SELECT * FROM silver_order_lines ANTI JOIN latest_lines USING (order_id, line_number)
),
totals AS (
    SELECT order_id, count(product_id) AS line_count, sum(quantity * unit_price) AS order_total
    FROM merged_lines
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date, line_count, order_total,
    order_id IN (SELECT order_id FROM latest_orders UNION SELECT order_id FROM latest_lines)
        AS refreshed
FROM merged_orders LEFT JOIN totals USING (order_id)
