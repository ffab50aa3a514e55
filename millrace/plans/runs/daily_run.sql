WITH web_sessions AS (FROM main.web_sessions WHERE shard_suffix BETWEEN '20160801' AND '20170801'),
ad_spend AS (FROM main.ad_spend WHERE spend_date BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'),
$terms
SELECT * EXCLUDE (revenue_micros, spend_micros)
FROM fact LEFT JOIN funnel USING (activity_date, channel_group)
WHERE (SELECT count(DISTINCT session_key) = count(*) AND count(session_date) = count(*) FROM all_sessions)
    AND (SELECT count(channel) = count(*) FROM spend_lines)
