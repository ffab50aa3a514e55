WITH $terms
SELECT
    full_visitor_id,
    count(*) AS sessions,
    sum(purchase_count)::BIGINT AS purchases,
    sum(revenue_micros) / 1e6 AS revenue_usd,
    min(session_start) AS first_start,
    arg_min(channel_group, session_no) AS first_group,
    max(session_start) AS last_start,
    arg_max(channel_group, session_no) AS last_group,
    min(session_start) FILTER (converts) AS first_purchase_start
FROM complete_sessions
GROUP BY ALL
