SELECT
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CASE grouping(category, subcategory)
        WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total'
    END AS grain,
    category,
    subcategory,
    count(DISTINCT order_id) AS order_count,
    CAST(sum(quantity) AS BIGINT) AS units,
    sum(quantity * unit_price) AS revenue
FROM silver_order_lines JOIN silver_orders USING (order_id)
LEFT JOIN silver_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY order_month, ROLLUP (category, subcategory)
