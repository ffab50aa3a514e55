WITH $terms,
weighed AS (
    SELECT *, [
        (session_no = min(session_no) OVER journey)::DOUBLE,
        (session_no = max(session_no) OVER journey)::DOUBLE,
        (row_number() OVER (journey ORDER BY channel_group = 'Direct', session_no DESC) = 1)::DOUBLE,
        1,
        pow(0.5, (last_start - visit_start_time) / 604800)
    ] AS weights
    FROM touches JOIN journeys USING (full_visitor_id, journey_no)
    WHERE converted
    WINDOW journey AS (PARTITION BY full_visitor_id, journey_no)
),
shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY full_visitor_id, journey_no, model) AS share
    FROM (
        SELECT *, unnest(weights) AS weight,
            unnest(['first_touch', 'last_touch', 'last_non_direct', 'linear', 'time_decay']) AS model
        FROM weighed
    )
)
SELECT model, channel_group,
    fsum(share * journey_purchases) AS credited_purchases,
    fsum(share * journey_micros) / 1e6 AS credited_revenue_usd
FROM shares
GROUP BY ALL
