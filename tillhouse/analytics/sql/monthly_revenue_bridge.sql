WITH spending AS (
    SELECT
        customer_id,
        CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        coalesce(sum(quantity * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 2))), 0) AS spent
    FROM silver_order_lines JOIN silver_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
month_before AS (
    SELECT customer_id, CAST(order_month + INTERVAL 1 MONTH AS DATE) AS order_month, spent AS was
    FROM spending
),
changes AS (
    SELECT
        *,
        order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_first
    FROM spending FULL JOIN month_before USING (customer_id, order_month)
)
SELECT
    order_month,
    sum(coalesce(was, 0)) AS previous_revenue,
    sum(if(is_first, spent, 0)) AS from_new,
    sum(if(NOT is_first AND was IS NULL, spent, 0)) AS from_returning,
    sum(if(spent > was, spent - was, 0)) AS from_growing,
    sum(if(spent < was, spent - was, 0)) AS from_shrinking,
    sum(if(spent IS NULL, -was, 0)) AS from_pausing,
    sum(coalesce(spent, 0)) AS revenue
FROM changes
WHERE order_month <= (SELECT max(order_month) FROM spending)
GROUP BY order_month
