WITH notices AS (FROM bronze_deletions WHERE record_id IS NOT NULL),
kept_customers AS (
    FROM silver_customers
    WHERE customer_id NOT IN (SELECT record_id FROM notices WHERE source_name = 'customers')
),
kept_orders AS (
    FROM silver_orders
    WHERE order_id NOT IN (SELECT record_id FROM notices WHERE source_name = 'orders')
        AND customer_id NOT IN (SELECT record_id FROM notices WHERE source_name = 'customers')
),
sales AS (
    SELECT order_id, customer_id, order_date, quantity * unit_price AS amount
    FROM silver_order_lines JOIN kept_orders USING (order_id)
)
SELECT 'fact_sales' AS table_name, order_id AS member_id,
    count(*) AS item_count, sum(amount) AS amount
FROM sales GROUP BY ALL
UNION ALL
SELECT 'fact_orders', order_id, NULL, sum(amount)
FROM kept_orders LEFT JOIN sales USING (order_id) GROUP BY order_id
UNION ALL
SELECT 'dim_customer', customer_id, NULL, NULL FROM kept_customers
UNION ALL
SELECT 'dim_product', product_id, NULL, NULL FROM silver_products
WHERE product_id NOT IN (SELECT record_id FROM notices WHERE source_name = 'products')
UNION ALL
SELECT 'daily_sales', CAST(order_date AS VARCHAR), count(DISTINCT order_id), sum(amount)
FROM sales GROUP BY order_date
UNION ALL
SELECT 'customer_lifetime_value', customer_id, count(DISTINCT order_id), sum(amount)
FROM kept_customers LEFT JOIN sales USING (customer_id) GROUP BY customer_id
UNION ALL
SELECT 'kpi_summary', NULL, count(DISTINCT order_id), sum(amount) FROM sales
