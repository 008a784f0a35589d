WITH sold AS (
    SELECT category, order_date, sum(quantity * unit_price) AS revenue
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    LEFT JOIN silver_products USING (product_id)
    WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31'
    GROUP BY ALL
),
spans AS (
    SELECT DISTINCT category,
        min(order_date) OVER () AS first_day, max(order_date) OVER () AS last_day
    FROM sold
),
days AS (
    SELECT category,
        CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM spans
),
filled AS (
    SELECT days.category, calendar_date, coalesce(revenue, 0) AS revenue
    FROM days
    LEFT JOIN sold
        ON sold.category IS NOT DISTINCT FROM days.category AND order_date = calendar_date
)
SELECT *,
    avg(revenue) OVER (PARTITION BY category ORDER BY calendar_date ROWS 6 PRECEDING) AS average_7d,
    sum(revenue) OVER (PARTITION BY category, year(calendar_date) ORDER BY calendar_date)
        AS year_to_date,
    lag(revenue, 364) OVER (PARTITION BY category ORDER BY calendar_date) AS revenue_last_year
FROM filled
