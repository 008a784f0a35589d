WITH loads AS (
    SELECT CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on
    FROM (FROM bronze_orders UNION ALL BY NAME FROM bronze_order_lines)
),
days AS (
    SELECT CAST(unnest(generate_series(min(loaded_on), max(loaded_on), INTERVAL 1 DAY)) AS DATE)
        AS run_date
    FROM loads
),
latest_orders AS (
    SELECT run_date, order_id, customer_id
    FROM days JOIN bronze_orders ON CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) <= run_date
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, order_id
        ORDER BY _ingested_at DESC, _source_file DESC, customer_id DESC
    ) = 1
),
latest_lines AS (
    SELECT run_date, order_id, line_number, quantity * unit_price AS amount
    FROM days JOIN bronze_order_lines ON CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) <= run_date
    WHERE order_id IS NOT NULL AND line_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, order_id, line_number
        ORDER BY _ingested_at DESC, _source_file DESC,
            product_id DESC, quantity DESC, unit_price DESC
    ) = 1
),
merged_orders AS (
    SELECT run_date, order_id, coalesce(new.customer_id, old.customer_id) AS customer_id
    FROM (FROM days, silver_orders) AS old FULL JOIN latest_orders AS new USING (run_date, order_id)
),
merged_lines AS (
    SELECT run_date, order_id, if(new.order_id IS NULL, quantity * unit_price, amount) AS amount
    FROM (FROM days, silver_order_lines) AS old
    FULL JOIN latest_lines AS new USING (run_date, order_id, line_number)
)
SELECT run_date, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers, sum(amount) AS total_revenue
FROM days
LEFT JOIN (FROM merged_lines JOIN merged_orders USING (run_date, order_id)) USING (run_date)
GROUP BY run_date
