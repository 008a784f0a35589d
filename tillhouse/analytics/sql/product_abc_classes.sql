WITH earned AS (
    SELECT product_id,
        coalesce(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(19, 2))), 0) AS revenue
    FROM silver_products
    LEFT JOIN (silver_order_lines JOIN silver_orders USING (order_id)) USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT product_id, row_number() OVER best_first AS revenue_rank,
        sum(revenue) OVER best_first AS cumulative, sum(revenue) OVER () AS total
    FROM earned
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, CAST(cumulative / total AS DOUBLE) AS cumulative_share,
    CASE
        WHEN revenue <= 0 THEN 'none'
        WHEN (cumulative - revenue) * 100 < total * 80 THEN 'A'
        WHEN (cumulative - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
