WITH purchases AS (
    SELECT DISTINCT order_id, event_ts AS purchased_at
    FROM bronze_clickstream ANTI JOIN silver_orders USING (order_id)
    WHERE event_type = 'purchase' AND order_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT purchases.order_id, purchased_at,
    min(_ingested_at) AS confirmed_at, confirmed_at IS NOT NULL AS confirmed
FROM purchases
LEFT JOIN bronze_orders
    ON bronze_orders.order_id = purchases.order_id
    AND _ingested_at BETWEEN purchased_at AND purchased_at + INTERVAL 48 HOURS
GROUP BY purchases.order_id, purchased_at
