WITH $terms,
valued AS (SELECT *, if(sessions = 0, 0, revenue_usd / sessions) AS revenue_per_session FROM group_totals)
SELECT
    * EXCLUDE (revenue_micros, spend_micros),
    coalesce(sessions / nullif(sum(sessions) OVER (), 0), 0) AS session_share,
    coalesce(revenue_usd / nullif(sum(revenue_micros) OVER () / 1e6, 0), 0) AS revenue_share,
    if(purchases = 0, 0, spend_usd / purchases) AS cost_per_acquisition,
    if(spend_usd = 0, 0, revenue_usd / spend_usd) AS return_on_ad_spend,
    row_number() OVER (ORDER BY revenue_per_session DESC, channel_group) AS value_rank,
    row_number() OVER (ORDER BY sessions DESC, channel_group) AS volume_rank
FROM valued
