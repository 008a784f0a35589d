SELECT * FROM silver_order_lines ANTI JOIN silver_orders USING (order_id)
