WITH views AS (
    SELECT product_id, category, visitor_id,
        time_bucket(INTERVAL 6 HOURS, timezone('UTC', event_ts))
            - to_hours(unnest([0, 6, 12, 18])) AS utc_start
    FROM bronze_clickstream JOIN silver_products USING (product_id)
    WHERE event_type = 'product_view' AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
),
counted AS (
    SELECT timezone('UTC', utc_start) AS window_start, product_id, category,
        count(DISTINCT visitor_id) AS viewers
    FROM views
    GROUP BY ALL
)
SELECT window_start, CAST(row_number() OVER best_first AS INTEGER) AS view_rank,
    product_id, category, viewers
FROM counted
WINDOW best_first AS (PARTITION BY window_start ORDER BY viewers DESC, product_id)
QUALIFY view_rank <= 10
