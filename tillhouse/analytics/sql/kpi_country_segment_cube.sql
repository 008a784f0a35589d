WITH sales AS (
    SELECT order_id, customer_id, CAST(year(order_date) AS INTEGER) AS order_year,
        country, customer_segment, quantity, unit_price
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    LEFT JOIN silver_customers USING (customer_id)
)
SELECT
    CAST(grouping(order_year, country, customer_segment) AS INTEGER) AS rolled_up,
    order_year,
    country,
    customer_segment,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    sum(quantity * unit_price) AS total_revenue
FROM sales
GROUP BY CUBE (order_year, country, customer_segment)
HAVING count(*) > 0
