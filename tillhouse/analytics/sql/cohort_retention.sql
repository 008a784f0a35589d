WITH dated AS (
    SELECT customer_id, order_date,
        CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE)
            AS cohort_month
    FROM silver_orders
    WHERE order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT
    cohort_month,
    CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS month_offset,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS order_count,
    cohort_size,
    active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
