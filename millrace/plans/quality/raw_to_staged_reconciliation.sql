WITH $terms,
classed AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY full_visitor_id, visit_id, visit_start_time) > 1 THEN 'copied'
        WHEN rank() OVER (PARTITION BY full_visitor_id, visit_id ORDER BY visit_start_time NULLS FIRST) = 1 THEN 'kept'
        ELSE 'dropped'
    END AS fate
    FROM export_rows
)
SELECT
    session_date AS activity_date,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'copied') AS copied_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    sum(if(fate = 'copied', revenue_micros, 0)) / 1e6 AS copied_revenue_usd,
    sum(if(fate = 'dropped', revenue_micros, 0)) / 1e6 AS dropped_revenue_usd,
    sum(if(fate = 'kept', revenue_micros, 0)) / 1e6 AS kept_revenue_usd,
    sum(if(fate = 'dropped', purchase_count, 0))::BIGINT AS dropped_purchases
FROM classed
GROUP BY ALL
