WITH clicks AS (
    SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date
    FROM bronze_clickstream
    WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
),
views AS (
    SELECT visitor_id, event_date, min(event_ts) AS reached_at
    FROM clicks
    WHERE event_type = 'product_view'
    GROUP BY ALL
),
carts AS (
    SELECT visitor_id, event_date, min(event_ts) AS reached_at
    FROM clicks JOIN views USING (visitor_id, event_date)
    WHERE event_type = 'add_to_cart' AND event_ts >= views.reached_at
    GROUP BY ALL
),
checkouts AS (
    SELECT visitor_id, event_date, min(event_ts) AS reached_at
    FROM clicks JOIN carts USING (visitor_id, event_date)
    WHERE event_type = 'checkout' AND event_ts >= carts.reached_at
    GROUP BY ALL
),
purchases AS (
    SELECT visitor_id, event_date, min(event_ts) AS reached_at
    FROM clicks JOIN checkouts USING (visitor_id, event_date)
    WHERE event_type = 'purchase' AND event_ts >= checkouts.reached_at
    GROUP BY ALL
)
SELECT
    event_date,
    count(*) AS viewed,
    count(carts.reached_at) AS carted,
    count(checkouts.reached_at) AS checked_out,
    count(purchases.reached_at) AS purchased,
    purchased / viewed AS conversion
FROM views
LEFT JOIN carts USING (visitor_id, event_date)
LEFT JOIN checkouts USING (visitor_id, event_date)
LEFT JOIN purchases USING (visitor_id, event_date)
GROUP BY event_date
