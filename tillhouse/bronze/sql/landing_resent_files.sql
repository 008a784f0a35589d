SELECT
    source_name,
    file_path,
    landed_at,
    first_value(file_path) OVER deliveries AS original_path,
    first_value(landed_at) OVER deliveries AS original_landed_at
FROM landing_files
WHERE regexp_matches(body, '[^[:space:]]')
WINDOW deliveries AS (PARTITION BY source_name, body ORDER BY landed_at, file_path)
QUALIFY file_path <> original_path
