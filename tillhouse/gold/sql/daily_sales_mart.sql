SELECT
    order_date,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    CAST(sum(quantity) AS BIGINT) AS units,
    sum(quantity * unit_price) AS revenue
FROM silver_order_lines JOIN silver_orders USING (order_id)
GROUP BY order_date
