SELECT
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    sum(quantity * unit_price) AS total_revenue
FROM silver_order_lines JOIN silver_orders USING (order_id)
