SELECT spend_date, channel, daily_spend_usd
FROM ad_spend
WHERE spend_date BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'
