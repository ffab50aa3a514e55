WITH $terms,
ranked AS (
    SELECT *, revenue_usd / sessions AS per_session, sessions / sum(sessions) OVER () AS share
    FROM group_totals
    WHERE sessions > 0
),
peak AS (
    SELECT date_trunc('month', activity_date)::DATE AS month, sum(sessions)::BIGINT AS sessions
    FROM fact
    WHERE activity_date IS NOT NULL
    GROUP BY ALL
    ORDER BY 2 DESC, 1
    LIMIT 1
),
totals AS (
    SELECT
        coalesce(sum(sessions), 0)::BIGINT AS total_sessions,
        coalesce(sum(revenue_micros), 0) / 1e6 AS total_revenue_usd,
        coalesce(sum(spend_micros) FILTER (channel_group IN ('Paid Search', 'Display')), 0) / 1e6 AS paid_spend_usd,
        coalesce(sum(revenue_micros) FILTER (channel_group IN ('Paid Search', 'Display')), 0) / 1e6 AS paid_revenue_usd
    FROM fact
)
SELECT
    *,
    if(paid_spend_usd = 0, 0, paid_revenue_usd / paid_spend_usd) AS paid_return,
    (SELECT channel_group FROM ranked ORDER BY per_session DESC, channel_group LIMIT 1) AS top_value_group,
    (SELECT max(per_session) FROM ranked) AS top_revenue_per_session,
    (SELECT channel_group FROM ranked ORDER BY sessions DESC, channel_group LIMIT 1) AS top_volume_group,
    (SELECT max(share) FROM ranked) AS top_volume_share,
    (SELECT month FROM peak) AS peak_month,
    (SELECT sessions FROM peak) AS peak_month_sessions
FROM totals
