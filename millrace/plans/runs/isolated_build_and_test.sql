WITH $terms,
tested (model, column_name, tests, contents) AS (
    SELECT 'staged_sessions', 'session_key', ['unique', 'not_null'], list(session_key) FROM all_sessions
    UNION ALL SELECT 'staged_sessions', 'session_date', ['not_null'], list(session_date::TEXT) FROM all_sessions
    UNION ALL SELECT 'staged_sessions', 'user_pseudo_id', ['not_null'], list(full_visitor_id) FROM all_sessions
    UNION ALL SELECT 'staged_spend', 'spend_date', ['not_null'], list(spend_date::TEXT) FROM spend_lines
    UNION ALL SELECT 'staged_spend', 'channel', ['not_null'], list(channel) FROM spend_lines
    UNION ALL SELECT 'sessions_with_channel', 'session_key', ['unique', 'not_null'], list(session_key) FROM all_sessions
    UNION ALL SELECT 'sessions_with_channel', 'channel_group', ['not_null'], list(channel_group) FROM all_sessions
    UNION ALL SELECT 'channel_performance', 'channel_date_key', ['unique', 'not_null'], list(channel_date_key) FROM fact
    UNION ALL SELECT 'channel_performance', 'activity_date', ['not_null'], list(activity_date::TEXT) FROM fact
    UNION ALL SELECT 'channel_performance', 'channel_group', ['not_null'], list(channel_group) FROM fact
    UNION ALL
    SELECT 'conversion_funnel', 'channel_date_key', ['unique', 'not_null'], list(md5(activity_date || channel_group))
    FROM funnel
),
counted AS (
    SELECT model, column_name, content, count(*) AS occurrences
    FROM (SELECT model, column_name, unnest(contents) AS content FROM tested)
    GROUP BY ALL
),
failing AS (
    SELECT model, column_name, 'not_null' AS test, occurrences AS failures FROM counted WHERE content IS NULL
    UNION ALL
    SELECT model, column_name, 'unique', count(content) FROM counted WHERE occurrences > 1 GROUP BY ALL
)
SELECT model, column_name, test, coalesce(failures, 0) AS failures, coalesce(failures, 0) = 0 AS passed
FROM (SELECT model, column_name, unnest(tests) AS test FROM tested)
LEFT JOIN failing USING (model, column_name, test)
