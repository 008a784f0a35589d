WITH placed AS (
    SELECT order_id, customer_id, CAST(timezone('UTC', min(_ingested_at)) AS DATE) AS held_on
    FROM bronze_orders ANTI JOIN silver_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
),
arrived AS (
    SELECT customer_id, CAST(timezone('UTC', min(_ingested_at)) AS DATE) AS released_on
    FROM bronze_customers
    GROUP BY ALL
)
SELECT order_id, customer_id, held_on, released_on,
    CAST(released_on - held_on AS INTEGER) AS days_held
FROM placed LEFT JOIN arrived USING (customer_id)
WHERE released_on IS NULL OR released_on > held_on
