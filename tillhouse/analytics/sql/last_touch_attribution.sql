WITH purchases AS (
    SELECT order_id, visitor_id, event_ts AS purchased_at
    FROM bronze_clickstream SEMI JOIN silver_orders USING (order_id)
    WHERE event_type = 'purchase' AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts, visitor_id) = 1
),
touches AS (
    SELECT visitor_id, channel, event_ts AS touched_at
    FROM bronze_clickstream
    WHERE channel <> 'direct'
),
totals AS (
    SELECT order_id, sum(quantity * unit_price) AS order_total FROM silver_order_lines GROUP BY ALL
)
SELECT order_id, purchases.visitor_id, purchased_at,
    coalesce(touches.channel, 'direct') AS channel, touched_at, order_total
FROM purchases
LEFT JOIN totals USING (order_id)
LEFT JOIN touches
    ON touches.visitor_id = purchases.visitor_id
    AND touched_at BETWEEN purchased_at - INTERVAL 168 HOURS AND purchased_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY touched_at DESC, touches.channel) = 1
