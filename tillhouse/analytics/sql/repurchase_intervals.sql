WITH gaps AS (
    SELECT customer_id,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM silver_orders WHERE order_date IS NOT NULL)
)
SELECT
    country,
    customer_segment,
    count(DISTINCT customer_id) AS repeat_customers,
    count(*) AS gap_count,
    avg(gap) AS mean_days,
    quantile_cont(gap, 0.5) AS median_days,
    quantile_cont(gap, 0.9) AS p90_days
FROM gaps LEFT JOIN silver_customers USING (customer_id)
WHERE gap IS NOT NULL
GROUP BY country, customer_segment
