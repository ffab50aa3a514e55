WITH $terms
SELECT
    full_visitor_id, visit_id, session_date, session_start, channel_group, purchase_count, session_revenue_usd,
    CASE
        WHEN on_time THEN 'unchanged'
        WHEN bool_or(on_time) OVER visit THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM export_rows
WINDOW visit AS (PARTITION BY full_visitor_id, visit_id)
QUALIFY row_number() OVER (visit ORDER BY visit_start_time NULLS FIRST, NOT on_time) = 1
