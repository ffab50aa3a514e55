WITH $terms
SELECT ad_group_id, spend_date, campaign_name, channel, spend_usd, make_timestamp(epoch_us(reported_at)) AS reported_at
FROM current_reports
