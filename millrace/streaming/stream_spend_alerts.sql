WITH $terms,
running AS (
    SELECT *, sum(spend_micros) OVER (PARTITION BY campaign_name, month ORDER BY spend_date) / 1e6 AS so_far
    FROM current_reports
    WHERE campaign_name IS NOT NULL
)
SELECT
    campaign_name,
    month,
    sum(spend_micros) / 1e6 AS month_spend_usd,
    min(spend_date) FILTER (so_far > 100) AS crossed_on,
    arg_min(so_far, spend_date) FILTER (so_far > 100) AS spend_at_crossing_usd
FROM running
GROUP BY ALL
HAVING month_spend_usd > 100
