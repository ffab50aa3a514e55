WITH $terms,
visitors AS (
    SELECT
        arg_min(channel_group, session_no) AS first_group,
        bool_or(converts) AS bought,
        coalesce(min(visit_start_time) FILTER (converts), (SELECT max(visit_start_time) FROM complete_sessions))
            - min(visit_start_time) AS waited
    FROM complete_sessions
    GROUP BY full_visitor_id
),
waits AS (
    SELECT
        first_group,
        wait_days,
        (sum(count(*)) OVER (PARTITION BY first_group ORDER BY wait_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (bought) AS buyers,
        count(*) FILTER (NOT bought) AS still_waiting
    FROM (SELECT *, waited // 86400 AS wait_days FROM visitors)
    GROUP BY first_group, wait_days
)
SELECT *, 1 - product(1 - buyers / at_risk) OVER (PARTITION BY first_group ORDER BY wait_days) AS bought_share
FROM waits
