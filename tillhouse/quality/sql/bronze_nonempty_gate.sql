WITH loads AS (
    SELECT 'bronze_orders' AS table_name, _ingested_at FROM bronze_orders
    UNION ALL SELECT 'bronze_customers', _ingested_at FROM bronze_customers
    UNION ALL SELECT 'bronze_products', _ingested_at FROM bronze_products
    UNION ALL SELECT 'bronze_clickstream', _ingested_at FROM bronze_clickstream
),
runs AS (SELECT table_name, CAST(timezone('UTC', _ingested_at) AS DATE) AS run_date FROM loads),
checked (table_name) AS (
    VALUES ('bronze_orders'), ('bronze_customers'), ('bronze_products'), ('bronze_clickstream')
)
SELECT
    table_name,
    count(run_date) AS row_count,
    row_count > 0 AS passed,
    count(*) FILTER (run_date = last_run) AS latest_run_rows,
    latest_run_rows > 0 AS fresh
FROM checked LEFT JOIN (SELECT *, max(run_date) OVER () AS last_run FROM runs) USING (table_name)
GROUP BY table_name
