WITH web_sessions AS (FROM main.web_sessions WHERE shard_suffix BETWEEN '20160801' AND '20170801'),
ad_spend AS (FROM main.ad_spend WHERE spend_date BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'),
$terms,
gate AS (
    SELECT count(DISTINCT session_key) = count(*)
        AND count(session_date) = count(*)
        AND (SELECT count(channel) = count(*) FROM spend_lines) AS passed
    FROM all_sessions
)
SELECT 'raw_sessions' AS table_name, count(*) AS row_count, false AS written_after_restart FROM web_sessions
UNION ALL SELECT 'raw_spend', count(*), false FROM ad_spend
UNION ALL SELECT 'campaign_history', count(*), false FROM versions_with_files
UNION ALL SELECT 'staged_sessions', count(*), false FROM all_sessions
UNION ALL SELECT 'channel_performance', if(passed, (SELECT count(*) FROM fact), 0), passed FROM gate
UNION ALL SELECT 'conversion_funnel', if(passed, (SELECT count(*) FROM funnel), 0), passed FROM gate
