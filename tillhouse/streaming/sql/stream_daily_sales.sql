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
)
SELECT
    order_date,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    sum(quantity * unit_price) AS revenue
FROM latest_lines JOIN latest_orders USING (order_id)
GROUP BY order_date
