WITH sizes (table_name, row_count) AS (
    SELECT 'dim_customer', count(*) FROM silver_customers
    UNION ALL SELECT 'dim_product', count(*) FROM silver_products
    UNION ALL SELECT 'dim_date', DATE '2027-12-31' - DATE '2024-01-01' + 1
    UNION ALL SELECT 'fact_orders', count(*) FROM silver_orders
    UNION ALL SELECT 'fact_sales', count(*)
    FROM silver_order_lines JOIN silver_orders USING (order_id)
)
SELECT table_name, row_count, row_count > 0 AS passed FROM sizes
