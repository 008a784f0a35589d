WITH calendar AS (
    SELECT CAST(day AS DATE) AS order_date,
        CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
        dayname(day) AS day_name
    FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT order_id, customer_id, product_id, order_date, quantity, unit_price,
    quantity * unit_price AS amount,
    country, customer_segment, category, subcategory, date_key, day_name
FROM silver_order_lines JOIN silver_orders USING (order_id)
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_products USING (product_id)
LEFT JOIN calendar USING (order_date)
