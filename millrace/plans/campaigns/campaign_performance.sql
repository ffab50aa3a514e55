WITH $terms,
both_sides AS (
    SELECT month, traffic_source_campaign AS campaign_name, full_visitor_id, purchase_count, revenue_micros
    FROM complete_sessions
    UNION ALL BY NAME
    SELECT month, campaign_name, spend_micros FROM current_reports
)
SELECT
    month,
    campaign_name,
    owner AS current_owner,
    count(full_visitor_id) AS sessions,
    count(DISTINCT full_visitor_id) AS users,
    coalesce(sum(purchase_count), 0)::BIGINT AS purchases,
    coalesce(sum(revenue_micros), 0) / 1e6 AS revenue_usd,
    coalesce(sum(spend_micros), 0) / 1e6 AS spend_usd,
    if(purchases = 0, 0, spend_usd / purchases) AS cost_per_acquisition,
    if(spend_usd = 0, 0, revenue_usd / spend_usd) AS return_on_ad_spend
FROM both_sides
LEFT JOIN (FROM versions WHERE valid_to IS NULL) USING (campaign_name)
WHERE campaign_name != '(not set)'
GROUP BY month, campaign_name, owner
