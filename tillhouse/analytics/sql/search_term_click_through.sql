WITH first_copies AS (
    SELECT *
    FROM bronze_clickstream
    WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_ts, visitor_id, event_type NULLS FIRST, search_text NULLS FIRST
    ) = 1
),
followed AS (
    SELECT visitor_id, event_type,
        trim(regexp_replace(lower(search_text), '[[:space:]]+', ' ', 'g'), ' ') AS term,
        lead(event_type) OVER history = 'product_view'
            AND lead(event_ts) OVER history <= event_ts + INTERVAL 30 MINUTES AS was_clicked
    FROM first_copies
    WINDOW history AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)
)
SELECT
    term,
    count(*) AS searches,
    count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (was_clicked) AS clicked,
    clicked / searches AS click_rate
FROM followed
WHERE event_type = 'search' AND term <> ''
GROUP BY term
