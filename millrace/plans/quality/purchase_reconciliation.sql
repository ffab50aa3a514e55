WITH $terms
SELECT
    full_visitor_id, visit_id, session_date, channel_group,
    CASE
        WHEN purchase_hits < purchase_count THEN 'hits_missing'
        WHEN purchase_hits > purchase_count THEN 'hits_extra'
        WHEN purchase_count > 0 AND revenue_micros = 0 THEN 'no_revenue'
        WHEN purchase_count = 0 AND revenue_micros != 0 THEN 'no_purchase'
    END AS issue,
    purchase_count, purchase_hits, session_revenue_usd AS revenue_usd
FROM (SELECT *, len([code FOR code IN actions IF code = '6']) AS purchase_hits FROM all_sessions)
WHERE issue IS NOT NULL
