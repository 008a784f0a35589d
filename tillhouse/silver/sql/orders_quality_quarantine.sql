SELECT *,
    concat_ws(
        ',',
        CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
        CASE
            WHEN try_cast(regexp_extract(order_timestamp, '^\d{4}-\d{2}-\d{2}') AS DATE) IS NULL
            THEN 'bad_timestamp'
        END
    ) AS broken_rules,
    order_id IS NULL OR customer_id IS NULL AS rejected
FROM bronze_orders
WHERE broken_rules <> ''
