WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    WHERE product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS product_baskets FROM baskets)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    count(*) / a.product_baskets AS confidence_a_to_b,
    count(*) / b.product_baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets)
        / (a.product_baskets * b.product_baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.product_baskets, b.product_baskets
HAVING count(*) >= 3
