WITH $terms
SELECT md5(activity_date || channel_group) AS channel_date_key, * FROM funnel
