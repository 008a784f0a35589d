WITH per_load AS (
    SELECT *
    FROM (SELECT * FROM silver_customers UNION ALL SELECT * FROM bronze_customers)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _ingested_at
        ORDER BY _source_file DESC, customer_name DESC, country DESC, customer_segment DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM per_load
    WINDOW loads AS (PARTITION BY customer_id ORDER BY _ingested_at)
    QUALIFY row_number() OVER loads = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER loads
        OR country IS DISTINCT FROM lag(country) OVER loads
        OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER loads
)
SELECT
    customer_id,
    CAST(row_number() OVER versions AS INTEGER) AS version_number,
    customer_name,
    country,
    customer_segment,
    _ingested_at AS valid_from,
    lead(_ingested_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY _ingested_at)
