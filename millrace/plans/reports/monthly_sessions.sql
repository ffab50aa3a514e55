WITH $terms,
months AS (
    SELECT
        date_trunc('month', activity_date)::DATE AS month,
        sum(sessions)::BIGINT AS sessions,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue_micros) / 1e6 AS revenue_usd,
        sum(spend_micros) / 1e6 AS spend_usd
    FROM fact
    WHERE activity_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    (this.sessions - previous.sessions) / nullif(previous.sessions, 0) AS session_change,
    this.month = (SELECT month FROM months ORDER BY sessions DESC, month LIMIT 1) AS is_peak
FROM months AS this
LEFT JOIN months AS previous ON previous.month + INTERVAL 1 MONTH = this.month
