WITH loads (table_name, loaded_at) AS (
    SELECT 'bronze.orders', _ingested_at FROM bronze_orders
    UNION ALL SELECT 'bronze.customers', _ingested_at FROM bronze_customers
    UNION ALL SELECT 'bronze.products', _ingested_at FROM bronze_products
    UNION ALL SELECT 'bronze.clickstream', _ingested_at FROM bronze_clickstream
    UNION ALL SELECT 'bronze.' || unnest(['orders', 'customers', 'products', 'clickstream']), NULL
),
bronze AS (
    SELECT table_name, count(loaded_at) AS row_count,
        max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS last_day
    FROM loads GROUP BY table_name
),
bronze_gate AS (SELECT min(row_count) > 0 FROM bronze),
merged_orders AS (
    FROM (
        SELECT 0 AS is_new, * FROM silver_orders
        UNION ALL BY NAME
        SELECT 1 AS is_new, * FROM bronze_orders WHERE (FROM bronze_gate)
    )
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY is_new DESC, _ingested_at DESC, _source_file DESC, customer_id DESC
    ) = 1
),
merged_customers AS (
    SELECT customer_id FROM silver_customers
    UNION
    SELECT customer_id FROM bronze_customers WHERE customer_id IS NOT NULL AND (FROM bronze_gate)
),
silver_gate AS (
    SELECT count(*) = 0 AND (FROM bronze_gate)
    FROM merged_orders ANTI JOIN merged_customers USING (customer_id)
),
sales AS (
    SELECT count(*) AS lines, sum(quantity * unit_price) AS revenue
    FROM silver_order_lines JOIN merged_orders USING (order_id)
),
star (table_name, row_count, revenue) AS (
    SELECT 'gold.fact_sales', lines, revenue FROM sales
    UNION ALL SELECT 'gold.fact_orders', count(*), (SELECT revenue FROM sales) FROM merged_orders
    UNION ALL SELECT 'gold.dim_customer', count(*), NULL FROM merged_customers
    UNION ALL SELECT 'gold.dim_product', count(*), NULL FROM silver_products
    UNION ALL SELECT 'gold.dim_date', DATE '2028-01-01' - DATE '2024-01-01', NULL
),
gold AS (
    SELECT *, (FROM silver_gate) AS published FROM star
    UNION ALL
    SELECT 'gold.kpi_summary', 1, max(revenue), min(row_count) > 0 AND (FROM silver_gate) FROM star
)
SELECT table_name, row_count, NULL::DOUBLE AS revenue,
    coalesce(last_day = max(last_day) OVER (), false) AS fresh
FROM bronze
UNION ALL SELECT 'silver.orders', count(*), NULL, NULL FROM merged_orders
UNION ALL SELECT 'silver.order_lines', count(*), NULL, NULL FROM silver_order_lines
UNION ALL SELECT 'silver.customers', count(*), NULL, NULL FROM merged_customers
UNION ALL SELECT 'silver.products', count(*), NULL, NULL FROM silver_products
UNION ALL
SELECT table_name, if(published, row_count, NULL), if(published, revenue, NULL), NULL FROM gold
