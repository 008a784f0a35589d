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
placed AS (
    SELECT * FROM latest_orders
    UNION ALL
    SELECT * FROM silver_orders ANTI JOIN latest_orders USING (order_id)
),
records AS (SELECT * FROM silver_customers UNION ALL SELECT * FROM bronze_customers)
SELECT order_id, placed.customer_id, order_date, country, customer_segment,
    records._ingested_at AS known_at
FROM placed
LEFT JOIN records
    ON records.customer_id = placed.customer_id
    AND CAST(timezone('UTC', records._ingested_at) AS DATE) - 1 <= order_date
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY records._ingested_at DESC, records._source_file DESC,
        customer_name DESC, country DESC, customer_segment DESC
) = 1
