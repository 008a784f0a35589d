WITH children (link, id) AS (
    SELECT 'orders -> customers', customer_id FROM silver_orders
    UNION ALL SELECT 'order_lines -> orders', order_id FROM silver_order_lines
    UNION ALL SELECT 'order_lines -> products', product_id FROM silver_order_lines
),
parents (link, id) AS (
    SELECT 'orders -> customers', customer_id FROM silver_customers
    UNION ALL SELECT 'order_lines -> orders', order_id FROM silver_orders
    UNION ALL SELECT 'order_lines -> products', product_id FROM silver_products
),
orphans AS (
    SELECT link, id AS orphan_key, count(*) AS orphan_rows
    FROM children ANTI JOIN parents USING (link, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT
    orphans.link,
    orphan_key,
    orphan_rows,
    count(id) AS similar_parents,
    CASE WHEN count(id) = 1 THEN min(id) END AS suggested_key
FROM orphans
LEFT JOIN parents
    ON parents.link = orphans.link AND lower(trim(id, ' ')) = lower(trim(orphan_key, ' '))
GROUP BY ALL
