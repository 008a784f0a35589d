WITH loads AS (
    SELECT _source_file, _ingested_at, count(*) AS row_count FROM bronze_clickstream GROUP BY ALL
)
SELECT
    _source_file AS source_file,
    min(_ingested_at) AS first_ingested_at,
    count(*) AS load_count,
    CAST(sum(row_count) AS BIGINT) AS rows_before,
    arg_min(row_count, _ingested_at) AS rows_after
FROM loads
GROUP BY _source_file
