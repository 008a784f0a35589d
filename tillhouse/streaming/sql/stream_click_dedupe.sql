SELECT event_id, visitor_id, customer_id, event_ts, event_type, product_id, order_id, channel,
    search_text, context.device, context.page_path, _ingested_at, _source_file
FROM bronze_clickstream
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at, event_ts, visitor_id NULLS FIRST, customer_id NULLS FIRST,
        event_type NULLS FIRST, product_id NULLS FIRST, order_id NULLS FIRST, channel NULLS FIRST,
        search_text NULLS FIRST, context.device NULLS FIRST, context.page_path NULLS FIRST,
        _source_file
) = 1
