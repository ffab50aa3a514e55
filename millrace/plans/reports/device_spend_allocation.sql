WITH $terms,
daily AS (
    SELECT spend_date AS session_date, channel_group, sum(spend_micros) / 1e6 AS spent FROM spend_lines GROUP BY ALL
),
shares AS (
    SELECT *, spent / count(*) OVER (PARTITION BY session_date, channel_group) AS share
    FROM complete_sessions FULL JOIN daily USING (session_date, channel_group)
)
SELECT
    channel_group,
    coalesce(device, '(unallocated)') AS device_category,
    count(session_key) AS sessions,
    coalesce(sum(revenue_micros), 0) / 1e6 AS revenue_usd,
    coalesce(fsum(share), 0) AS allocated_spend_usd,
    if(abs(allocated_spend_usd) < 1e-10, 0, revenue_usd / allocated_spend_usd) AS return_on_ad_spend
FROM shares
GROUP BY 1, 2
