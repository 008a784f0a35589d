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
)
SELECT * FROM latest_orders
UNION ALL
SELECT * FROM silver_orders ANTI JOIN latest_orders USING (order_id)
