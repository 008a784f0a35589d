WITH versions AS (
    SELECT *, CAST(timezone('UTC', _ingested_at) AS DATE) AS day
    FROM bronze_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE)
        AS snapshot_date
    FROM versions
),
standing AS (
    SELECT snapshot_date, order_status
    FROM days JOIN versions ON day <= snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, order_id
        ORDER BY _ingested_at DESC, _source_file DESC,
            customer_id DESC, order_timestamp DESC, order_status DESC
    ) = 1
)
SELECT snapshot_date, order_status, count(*) AS order_count FROM standing GROUP BY ALL
