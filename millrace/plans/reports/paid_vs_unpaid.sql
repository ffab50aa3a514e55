WITH $terms
SELECT
    if(spend_micros > 0, 'paid', 'unpaid') AS funding,
    count(*) AS channel_groups,
    sum(sessions)::BIGINT AS sessions,
    sum(revenue_micros) / 1e6 AS revenue_usd,
    sum(spend_micros) / 1e6 AS spend_usd,
    sum(revenue_micros - spend_micros) / 1e6 AS net_usd,
    coalesce(sum(revenue_micros) / 1e6 / (SELECT nullif(sum(revenue_micros), 0) / 1e6 FROM fact), 0) AS revenue_share
FROM group_totals
GROUP BY funding
