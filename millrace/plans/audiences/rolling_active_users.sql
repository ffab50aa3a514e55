WITH $terms,
calendar AS (
    SELECT generate_series(min(session_date), max(session_date), INTERVAL 1 DAY) AS days FROM complete_sessions
),
active AS (
    SELECT full_visitor_id, session_date, unnest([channel_group, 'All']) AS channel_group FROM complete_sessions
),
covered AS (SELECT *, session_date + age AS activity_date FROM (SELECT *, unnest(range(28))::INT AS age FROM active))
SELECT
    activity_date,
    channel_group,
    count(DISTINCT full_visitor_id) FILTER (age < 1) AS users_1d,
    count(DISTINCT full_visitor_id) FILTER (age < 7) AS users_7d,
    count(DISTINCT full_visitor_id) AS users_28d,
    if(users_28d = 0, 0, users_1d / users_28d) AS stickiness
FROM (
    SELECT channel_group, unnest((SELECT days FROM calendar))::DATE AS activity_date
    FROM (SELECT DISTINCT channel_group FROM active)
)
LEFT JOIN covered USING (activity_date, channel_group)
GROUP BY 1, 2
