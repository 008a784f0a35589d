WITH latest_lines AS (
    SELECT *
    FROM bronze_order_lines
    WHERE order_id IS NOT NULL AND line_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, line_number
        ORDER BY _ingested_at DESC, _source_file DESC,
            product_id DESC, quantity DESC, unit_price DESC
    ) = 1
)
SELECT latest_lines.* FROM latest_lines JOIN silver_order_lines USING (order_id, line_number)
UNION ALL
SELECT * FROM latest_lines ANTI JOIN silver_order_lines USING (order_id, line_number)
UNION ALL
SELECT * FROM silver_order_lines ANTI JOIN latest_lines USING (order_id, line_number)
