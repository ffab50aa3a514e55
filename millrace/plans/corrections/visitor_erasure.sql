WITH listed AS (
    WITH $terms
    SELECT full_visitor_id
    FROM complete_sessions
    GROUP BY full_visitor_id, session_date
    HAVING count(*) >= 5 OR sum(hit_count) >= 200
),
remaining AS (FROM web_sessions ANTI JOIN listed USING (full_visitor_id)),
layers AS (
    WITH web_sessions AS (FROM remaining), $terms
    SELECT session_date AS activity_date, channel_group, 1 AS raw_rows FROM export_rows
    UNION ALL BY NAME
    SELECT session_date AS activity_date, channel_group, 1 AS staged_rows FROM all_sessions
    UNION ALL BY NAME
    FROM fact
    UNION ALL BY NAME
    FROM funnel
)
SELECT
    activity_date,
    channel_group,
    count(raw_rows) AS raw_rows,
    count(staged_rows) AS staged_rows,
    coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(users), 0)::BIGINT AS users,
    coalesce(sum(purchases), 0)::BIGINT AS purchases,
    coalesce(sum(revenue_usd), 0) AS revenue_usd,
    coalesce(sum(spend_usd), 0) AS spend_usd,
    coalesce(sum(view_item_events), 0)::BIGINT AS view_item_events
FROM layers
WHERE activity_date IS NOT NULL
GROUP BY ALL
