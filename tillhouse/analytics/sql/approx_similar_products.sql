WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    WHERE product_id IS NOT NULL
    GROUP BY customer_id, product_id
    QUALIFY buyers >= 5
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_buyers,
    count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM bought AS a JOIN bought AS b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING 5 * count(*) >= a.buyers + b.buyers - count(*)
