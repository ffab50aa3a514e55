WITH $terms
SELECT spend_date, channel, channel_group, daily_spend_usd FROM spend_lines
