WITH views AS (
    SELECT DISTINCT customer_id, product_id, CAST(timezone('UTC', event_ts) AS DATE) AS day
    FROM bronze_clickstream
    WHERE event_type = 'product_view'
        AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
),
outcomes AS (
    SELECT *,
        EXISTS (
            SELECT *
            FROM silver_order_lines JOIN silver_orders USING (order_id)
            WHERE customer_id = views.customer_id AND product_id = views.product_id
                AND order_date BETWEEN day AND day + 7
        ) AS converted
    FROM views
)
SELECT
    CAST(date_trunc('month', day) AS DATE) AS view_month,
    product_id,
    count(*) AS view_count,
    count(DISTINCT customer_id) AS viewers,
    count(*) FILTER (converted) AS converted_views,
    converted_views / view_count AS conversion
FROM outcomes
GROUP BY view_month, product_id
