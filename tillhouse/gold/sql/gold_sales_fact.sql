SELECT order_id, customer_id, product_id, order_date, quantity, unit_price
FROM silver_order_lines JOIN silver_orders USING (order_id)
