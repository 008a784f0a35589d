WITH new_orders AS (
    SELECT
        min(try_cast(regexp_extract(order_timestamp, '^\d{4}-\d{2}-\d{2}') AS DATE)) AS order_date,
        CAST(timezone('UTC', min(_ingested_at)) AS DATE) AS arrival
    FROM bronze_orders ANTI JOIN silver_orders USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    order_date,
    count(*) AS order_count,
    count(*) FILTER (arrival - order_date > 1) AS late_count,
    median(arrival - order_date) AS median_lag,
    CAST(max(arrival - order_date) AS INTEGER) AS max_lag
FROM new_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
