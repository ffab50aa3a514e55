WITH $terms
SELECT
    channel,
    count(purchase_count) AS sessions,
    count(DISTINCT full_visitor_id) AS users,
    coalesce(sum(purchase_count), 0)::BIGINT AS purchases,
    coalesce(sum(revenue_micros), 0) / 1e6 AS revenue_usd,
    coalesce(sum(spend_micros), 0) / 1e6 AS spend_usd,
    if(purchases = 0, 0, spend_usd / purchases) AS cost_per_acquisition,
    if(spend_usd = 0, 0, revenue_usd / spend_usd) AS return_on_ad_spend
FROM (FROM all_sessions UNION ALL BY NAME FROM spend_lines)
GROUP BY channel
