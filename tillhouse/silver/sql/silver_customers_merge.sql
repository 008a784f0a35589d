WITH latest_customers AS (
    SELECT *
    FROM bronze_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY _ingested_at DESC, _source_file DESC,
            customer_name DESC, country DESC, customer_segment DESC, email DESC
    ) = 1
)
SELECT * FROM latest_customers
UNION ALL
SELECT * FROM silver_customers ANTI JOIN latest_customers USING (customer_id)
