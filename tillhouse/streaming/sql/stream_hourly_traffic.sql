WITH clicks AS (
    SELECT *, _ingested_at > event_ts + INTERVAL 72 HOURS AS too_late
    FROM bronze_clickstream
    WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS hour_start,
    event_type,
    count(DISTINCT event_id) FILTER (NOT too_late) AS event_count,
    count(DISTINCT visitor_id) FILTER (NOT too_late) AS visitor_count,
    count(*) FILTER (too_late) AS late_rows
FROM clicks
GROUP BY hour_start, event_type
