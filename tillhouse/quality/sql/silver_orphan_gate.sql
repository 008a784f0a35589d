SELECT 'orders -> customers' AS check_name, count(*) AS orphan_count, count(*) = 0 AS passed
FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
