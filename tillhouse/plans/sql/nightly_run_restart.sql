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
merged_customers AS (
    SELECT customer_id FROM silver_customers UNION SELECT customer_id FROM bronze_customers
),
merged_products AS (
    SELECT product_id FROM silver_products UNION SELECT product_id FROM bronze_products
),
figures AS (
    SELECT
        (SELECT count(*) FROM merged_orders) AS order_rows,
        (SELECT count(customer_id) FROM merged_customers) AS customer_rows,
        (SELECT count(product_id) FROM merged_products) AS product_rows,
        (SELECT count(*) FROM merged_lines) AS line_rows,
        (SELECT count(*) FROM merged_orders ANTI JOIN silver_customers USING (customer_id))
            AS orphans_at_stop,
        (SELECT count(*) FROM merged_orders ANTI JOIN merged_customers USING (customer_id))
            AS orphans_at_end,
        count(*) AS sales,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS total_customers,
        sum(quantity * unit_price) AS total_revenue
    FROM merged_lines JOIN merged_orders USING (order_id)
)
SELECT order_rows, customer_rows, product_rows, line_rows, orphans_at_stop, orphans_at_end,
    if(passed, total_orders, NULL) AS total_orders,
    if(passed, total_customers, NULL) AS total_customers,
    if(passed, total_revenue, NULL) AS total_revenue
FROM (SELECT *, orphans_at_end = 0 AND product_rows > 0 AND sales > 0 AS passed FROM figures)
