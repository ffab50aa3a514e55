WITH $terms,
placed AS (
    SELECT
        channel_group,
        hit.ecommerce_action.action_type AS code,
        time_bucket(INTERVAL 15 MINUTE, session_start + to_microseconds(1000 * hit.time_ms))
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (
        SELECT *, unnest(hits) AS hit
        FROM (SELECT DISTINCT ON (full_visitor_id, visit_id, visit_start_time) * FROM export_rows)
    )
)
SELECT
    window_start,
    channel_group,
    count(*) FILTER (code = '2') AS view_events,
    count(*) FILTER (code = '3') AS cart_events,
    count(*) FILTER (code IN ('5', '8')) AS checkout_events,
    count(*) FILTER (code = '6') AS purchase_hits
FROM placed
WHERE window_start IS NOT NULL AND code IN ('2', '3', '5', '6', '8')
GROUP BY ALL
