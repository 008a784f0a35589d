SELECT
    customer_id,
    country,
    customer_segment,
    count(DISTINCT order_id) AS order_count,
    sum(quantity * unit_price) AS lifetime_value,
    lifetime_value / order_count AS average_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM silver_customers
LEFT JOIN (silver_order_lines JOIN silver_orders USING (order_id)) USING (customer_id)
GROUP BY customer_id, country, customer_segment
