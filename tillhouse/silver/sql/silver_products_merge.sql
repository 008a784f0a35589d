WITH latest_products AS (
    SELECT *
    FROM bronze_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingested_at DESC, _source_file DESC,
            product_name DESC, category DESC, subcategory DESC, description DESC
    ) = 1
)
SELECT * FROM latest_products
UNION ALL
SELECT * FROM silver_products ANTI JOIN latest_products USING (product_id)
