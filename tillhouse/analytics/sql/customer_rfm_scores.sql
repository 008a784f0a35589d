WITH buyers AS (
    SELECT
        customer_id,
        CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(19, 2))), 0)
            AS monetary,
        count(*) OVER () AS n
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    WHERE order_date < DATE '2026-01-01'
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n AS INTEGER) AS m_score
FROM buyers
