WITH placed AS (
    SELECT * FROM bronze_clickstream
    WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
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
)
SELECT
    visitor_id,
    session_start,
    session_end,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT product_id) FILTER (event_type = 'product_view') AS products_viewed,
    first(channel ORDER BY event_ts, event_id, channel) FILTER (channel IS NOT NULL) AS channel,
    last(customer_id ORDER BY event_ts, event_id, customer_id) FILTER (customer_id IS NOT NULL)
        AS customer_id,
    count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM clicks
GROUP BY visitor_id, session_start, session_end
