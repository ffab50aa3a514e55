WITH $terms,
calendar AS (
    SELECT generate_series(min(session_date), max(session_date), INTERVAL 1 DAY) AS days FROM complete_sessions
),
daily AS (
    SELECT channel_group, session_date, count(session_key) AS sessions
    FROM (
        SELECT channel_group, unnest((SELECT days FROM calendar))::DATE AS session_date
        FROM (SELECT DISTINCT channel_group FROM complete_sessions)
    )
    LEFT JOIN complete_sessions USING (channel_group, session_date)
    GROUP BY ALL
),
placed AS (
    SELECT *, unnest(['weekday', 'month']) AS cycle, unnest([isodow(session_date), month(session_date)]) AS position
    FROM daily
)
SELECT channel_group, cycle, position,
    count(*) AS days,
    sum(sessions) / count(*) AS mean_sessions,
    mean_sessions / any_value(overall_mean) AS seasonal_index
FROM placed
JOIN (SELECT channel_group, sum(sessions) / count(*) AS overall_mean FROM daily GROUP BY ALL) USING (channel_group)
GROUP BY channel_group, cycle, position
