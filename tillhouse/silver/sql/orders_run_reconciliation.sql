WITH marked AS (SELECT *, order_id IS NULL OR customer_id IS NULL AS incomplete FROM bronze_orders),
fates AS (
    SELECT
        CAST(timezone('UTC', _ingested_at) AS DATE) AS run_date,
        CASE
            WHEN incomplete THEN 'rejected'
            WHEN row_number() OVER versions > 1 THEN 'superseded'
            WHEN order_id IN (SELECT order_id FROM silver_orders) THEN 'updated'
            ELSE 'inserted'
        END AS fate
    FROM marked
    WINDOW versions AS (PARTITION BY order_id, incomplete ORDER BY _ingested_at DESC)
)
SELECT
    run_date,
    count(*) AS received,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'updated') AS updated
FROM fates
GROUP BY run_date
