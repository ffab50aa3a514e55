WITH $terms
SELECT
    month, channel_group, device AS device_category,
    count(*) AS sessions,
    count(DISTINCT full_visitor_id) AS users,
    count(DISTINCT full_visitor_id) FILTER (converts) AS buyers,
    sum(purchase_count)::BIGINT AS purchases,
    sum(revenue_micros) / 1e6 AS revenue_usd
FROM complete_sessions
GROUP BY CUBE (month, channel_group, device)
HAVING count(*) > 0
