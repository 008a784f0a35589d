WITH facts AS (
    SELECT 'fact_sales' AS fact_name, customer_id, product_id, order_date
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'fact_orders', customer_id, NULL, order_date FROM silver_orders
),
used (fact_name, dimension_name, key, found) AS (
    SELECT fact_name, 'dim_customer', customer_id, silver_customers.customer_id IS NOT NULL
    FROM facts LEFT JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT fact_name, 'dim_product', product_id, silver_products.product_id IS NOT NULL
    FROM facts LEFT JOIN silver_products USING (product_id)
    UNION ALL
    SELECT fact_name, 'dim_date', CAST(order_date AS VARCHAR),
        (order_date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31') IS TRUE
    FROM facts
),
links (fact_name, dimension_name) AS (
    VALUES ('fact_sales', 'dim_customer'), ('fact_sales', 'dim_product'),
        ('fact_sales', 'dim_date'), ('fact_orders', 'dim_customer'), ('fact_orders', 'dim_date')
)
SELECT
    fact_name,
    dimension_name,
    count(found) AS checked_rows,
    count(*) FILTER (NOT found) AS orphan_rows,
    count(found) FILTER (key IS NULL) AS null_key_rows,
    count(DISTINCT key) FILTER (NOT found) AS missing_keys,
    orphan_rows = 0 AS passed
FROM links LEFT JOIN used USING (fact_name, dimension_name)
GROUP BY fact_name, dimension_name
