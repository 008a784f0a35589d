WITH placed AS (
    SELECT * FROM bronze_clickstream
    WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
),
instants AS (
    SELECT visitor_id, event_ts,
        epoch_us(event_ts) - epoch_us(lag(event_ts) OVER history) AS pause
    FROM (SELECT DISTINCT visitor_id, event_ts FROM placed)
    WINDOW history AS (PARTITION BY visitor_id ORDER BY event_ts)
),
numbered AS (
    SELECT visitor_id, event_ts,
        count(*) FILTER (pause > 30 * 60 * 1000000) OVER history AS visit
    FROM instants
    WINDOW history AS (PARTITION BY visitor_id ORDER BY event_ts)
),
clicks AS (
    SELECT *, min(event_ts) OVER visits AS session_start, max(event_ts) OVER visits AS session_end
    FROM placed JOIN numbered USING (visitor_id, event_ts)
    WINDOW visits AS (PARTITION BY visitor_id, visit)
),
adds AS (
    SELECT visitor_id, session_start, session_end, product_id, max(event_ts) AS added_at
    FROM clicks
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM adds
ANTI JOIN clicks
    ON clicks.visitor_id = adds.visitor_id
    AND clicks.session_start = adds.session_start
    AND event_ts >= added_at
    AND (
        event_type = 'purchase'
        OR (event_type = 'remove_from_cart' AND clicks.product_id = adds.product_id)
    )
