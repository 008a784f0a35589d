SELECT 'dim_customer' AS table_name, customer_id AS member_id,
    customer_name, country, customer_segment
FROM silver_customers
UNION ALL BY NAME
SELECT 'dim_product' AS table_name, product_id AS member_id, product_name, category, subcategory
FROM silver_products
UNION ALL BY NAME
SELECT
    'dim_date' AS table_name,
    strftime(day, '%Y%m%d') AS member_id,
    CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(day AS DATE) AS calendar_date,
    CAST(year(day) AS INTEGER) AS year,
    CAST(quarter(day) AS INTEGER) AS quarter,
    CAST(month(day) AS INTEGER) AS month,
    CAST(day(day) AS INTEGER) AS day_of_month,
    dayname(day) AS day_name
FROM generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS calendar (day)
