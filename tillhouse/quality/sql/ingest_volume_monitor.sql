WITH loads AS (
    SELECT 'bronze_orders' AS table_name, _ingested_at FROM bronze_orders
    UNION ALL SELECT 'bronze_order_lines', _ingested_at FROM bronze_order_lines
    UNION ALL SELECT 'bronze_customers', _ingested_at FROM bronze_customers
    UNION ALL SELECT 'bronze_products', _ingested_at FROM bronze_products
    UNION ALL SELECT 'bronze_clickstream', _ingested_at FROM bronze_clickstream
),
runs AS (SELECT table_name, CAST(timezone('UTC', _ingested_at) AS DATE) AS run_date FROM loads),
spans AS (
    SELECT table_name, min(run_date) AS first_run, max(max(run_date)) OVER () AS last_run
    FROM runs
    GROUP BY table_name
),
days AS (
    SELECT table_name,
        CAST(unnest(generate_series(first_run, last_run, INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM spans
),
volumes AS (
    SELECT table_name, run_date, count(runs.run_date) AS row_count
    FROM days LEFT JOIN runs USING (table_name, run_date)
    GROUP BY ALL
)
SELECT *,
    if(count(*) OVER week_before = 7, quantile_disc(row_count, 0.5) OVER week_before, NULL)
        AS usual_rows,
    CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'ok'
    END AS status
FROM volumes
WINDOW week_before AS (
    PARTITION BY table_name ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
