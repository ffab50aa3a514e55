WITH $terms,
paid AS (FROM fact WHERE channel_group IN ('Paid Search', 'Display') AND activity_date IS NOT NULL AND spend_usd > 0),
compared AS (
    SELECT
        this.activity_date, this.channel_group, this.spend_usd, this.revenue_usd, this.return_on_ad_spend,
        count(past.activity_date) AS baseline_days,
        if(count(past.activity_date) < 14, NULL, sum(past.revenue_micros) / 1e6 / (sum(past.spend_micros) / 1e6))
            AS baseline_return
    FROM paid AS this
    LEFT JOIN paid AS past
        ON past.channel_group = this.channel_group AND this.activity_date - past.activity_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    *,
    coalesce(return_on_ad_spend < baseline_return / 2, false) AS underperforming,
    if(underperforming, spend_usd * baseline_return - revenue_usd, 0) AS shortfall_usd
FROM compared
