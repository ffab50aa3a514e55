WITH $terms,
paced AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY session_date) AS day_sessions,
        visit_start_time - lag(visit_start_time) OVER (PARTITION BY full_visitor_id, session_date ORDER BY session_no)
            AS gap
    FROM complete_sessions
)
SELECT
    full_visitor_id,
    session_date AS activity_date,
    count(*) AS sessions,
    sum(hit_count)::BIGINT AS hit_count,
    count(DISTINCT channel_group) AS channel_groups,
    sum(revenue_micros) / 1e6 AS revenue_usd,
    count(*) / any_value(day_sessions) AS share_of_day,
    min(gap) AS shortest_gap_seconds
FROM paced
GROUP BY ALL
HAVING count(*) >= 5 OR sum(hit_count) >= 200
