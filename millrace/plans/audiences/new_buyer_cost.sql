WITH $terms,
both_sides AS (
    SELECT month, channel_group, revenue_micros,
        session_no = min(session_no) OVER (PARTITION BY full_visitor_id) AS is_new
    FROM complete_sessions
    WHERE converts
    UNION ALL BY NAME
    SELECT date_trunc('month', spend_date)::DATE AS month, channel_group, spend_micros
    FROM spend_lines
    WHERE spend_date IS NOT NULL
)
SELECT
    month,
    channel_group,
    count(*) FILTER (is_new) AS new_buyers,
    count(*) FILTER (NOT is_new) AS repeat_sessions,
    sum(if(is_new, revenue_micros, 0)) / 1e6 AS new_revenue_usd,
    sum(if(NOT is_new, revenue_micros, 0)) / 1e6 AS repeat_revenue_usd,
    coalesce(sum(spend_micros), 0) / 1e6 AS spend_usd,
    if(new_buyers = 0, 0, spend_usd / new_buyers) AS cost_per_new_buyer
FROM both_sides
GROUP BY month, channel_group
