WITH versions AS (
    SELECT order_id, order_status, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS loaded_on
    FROM (FROM silver_orders UNION ALL BY NAME FROM bronze_orders)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
milestones AS (
    SELECT
        order_id,
        min(loaded_on) FILTER (order_status = 'placed') AS placed_on,
        min(loaded_on) FILTER (order_status = 'shipped') AS shipped_on,
        min(loaded_on) FILTER (order_status = 'delivered') AS delivered_on,
        min(loaded_on) FILTER (order_status = 'cancelled') AS cancelled_on,
        min(loaded_on) FILTER (order_status = 'returned') AS returned_on
    FROM versions
    GROUP BY order_id
)
SELECT
    *,
    CAST(if(shipped_on >= placed_on, shipped_on - placed_on, NULL) AS INTEGER) AS days_to_ship,
    CAST(if(delivered_on >= shipped_on, delivered_on - shipped_on, NULL) AS INTEGER)
        AS days_in_transit
FROM milestones
