WITH monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        category, product_id, product_name,
        CAST(sum(quantity) AS BIGINT) AS units,
        sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(19, 2))) AS revenue
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    JOIN silver_products USING (product_id)
    WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category, CAST(row_number() OVER best_first AS INTEGER) AS sales_rank,
    product_id, product_name, units, revenue
FROM monthly
WINDOW best_first AS (PARTITION BY order_month, category ORDER BY revenue DESC, product_id)
QUALIFY sales_rank <= 10
