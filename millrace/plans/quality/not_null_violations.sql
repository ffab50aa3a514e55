WITH $terms
SELECT
    'staged_sessions' AS model, column_name, session_date AS row_date,
    full_visitor_id, visit_id, channel, session_revenue_usd AS amount_usd
FROM (
    SELECT 'session_key' AS column_name, * FROM all_sessions WHERE session_key IS NULL
    UNION ALL SELECT 'session_date', * FROM all_sessions WHERE session_date IS NULL
    UNION ALL SELECT 'user_pseudo_id', * FROM all_sessions WHERE full_visitor_id IS NULL
)
UNION ALL
SELECT 'staged_spend', column_name, spend_date, NULL, NULL, channel, daily_spend_usd
FROM (
    SELECT 'spend_date' AS column_name, * FROM spend_lines WHERE spend_date IS NULL
    UNION ALL SELECT 'channel', * FROM spend_lines WHERE channel IS NULL
)
