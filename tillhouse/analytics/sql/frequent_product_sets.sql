WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    WHERE product_id IS NOT NULL
),
occurrences (order_id, products) AS (
    SELECT order_id, [product_id] FROM baskets
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM occurrences JOIN baskets USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= (SELECT greatest(5, count(DISTINCT order_id) / 2000) FROM baskets)
)
SELECT
    array_to_string(products, ',') AS product_ids,
    CAST(len(products) AS INTEGER) AS set_size,
    count(*) AS basket_count,
    count(*) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
