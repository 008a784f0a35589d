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
SELECT
    sent.order_id,
    if(kept.order_id IS NULL, 'insert', 'update') AS change_type,
    kept.customer_id AS old_customer_id,
    sent.customer_id AS new_customer_id,
    kept.order_timestamp AS old_order_timestamp,
    sent.order_timestamp AS new_order_timestamp,
    kept.order_status AS old_order_status,
    sent.order_status AS new_order_status
FROM latest_orders AS sent LEFT JOIN silver_orders AS kept ON kept.order_id = sent.order_id
WHERE kept.customer_id IS DISTINCT FROM sent.customer_id
    OR kept.order_timestamp IS DISTINCT FROM sent.order_timestamp
    OR kept.order_status IS DISTINCT FROM sent.order_status
