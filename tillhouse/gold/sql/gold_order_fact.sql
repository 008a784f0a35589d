WITH totals AS (
    SELECT order_id, count(product_id) AS line_count, sum(quantity * unit_price) AS order_total
    FROM silver_order_lines
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date, line_count, order_total
FROM silver_orders LEFT JOIN totals USING (order_id)
