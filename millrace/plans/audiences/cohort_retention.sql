WITH $terms,
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, first_group) AS cohort_size
    FROM (
        SELECT full_visitor_id, min(month) AS cohort_month, arg_min(channel_group, session_no) AS first_group
        FROM complete_sessions
        GROUP BY ALL
    )
)
SELECT
    cohort_month,
    first_group,
    date_diff('month', cohort_month, month) AS months_since,
    cohort_size,
    count(DISTINCT full_visitor_id) AS active_visitors,
    active_visitors / cohort_size AS retention,
    sum(revenue_micros) / 1e6 AS revenue_usd,
    sum(sum(revenue_micros)) OVER (PARTITION BY cohort_month, first_group ORDER BY month) / 1e6 / cohort_size
        AS value_per_visitor
FROM complete_sessions JOIN members USING (full_visitor_id)
GROUP BY cohort_month, first_group, month, cohort_size
