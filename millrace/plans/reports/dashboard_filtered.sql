WITH $terms,
days AS (
    SELECT
        activity_date,
        sum(sessions)::BIGINT AS sessions,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue_micros) / 1e6 AS revenue_usd,
        sum(spend_micros) / 1e6 AS spend_usd,
        sum(revenue_micros) AS earned
    FROM fact
    WHERE activity_date BETWEEN DATE '2016-11-01' AND DATE '2016-12-31'
        AND channel_group IN ('Paid Search', 'Display', 'Referral')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (earned),
    if(purchases = 0, 0, spend_usd / purchases) AS cost_per_acquisition,
    if(spend_usd = 0, 0, revenue_usd / spend_usd) AS return_on_ad_spend,
    sum(earned) OVER (ORDER BY activity_date) / 1e6 AS revenue_to_date_usd
FROM days
