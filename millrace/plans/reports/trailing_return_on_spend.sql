WITH $terms
SELECT
    this.activity_date,
    this.channel_group,
    sum(past.revenue_micros) FILTER (this.activity_date - past.activity_date < 7) / 1e6 AS revenue_7d_usd,
    sum(past.spend_micros) FILTER (this.activity_date - past.activity_date < 7) / 1e6 AS spend_7d_usd,
    if(spend_7d_usd = 0, 0, revenue_7d_usd / spend_7d_usd) AS return_7d,
    sum(past.revenue_micros) FILTER (this.activity_date - past.activity_date < 28) / 1e6 AS revenue_28d_usd,
    sum(past.spend_micros) FILTER (this.activity_date - past.activity_date < 28) / 1e6 AS spend_28d_usd,
    if(spend_28d_usd = 0, 0, revenue_28d_usd / spend_28d_usd) AS return_28d,
    sum(past.revenue_micros - past.spend_micros) / 1e6 AS net_to_date_usd
FROM fact AS this
JOIN fact AS past ON past.channel_group = this.channel_group AND past.activity_date <= this.activity_date
WHERE this.channel_group IN ('Paid Search', 'Display')
GROUP BY this.activity_date, this.channel_group
