WITH paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 6 HOUR, true) AS opens
    FROM (SELECT user_id, make_timestamp(epoch_us(ts)) AS ts, event_type, value FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts)::BIGINT AS visit_number FROM paused
)
SELECT
    user_id,
    visit_number,
    ts::DATE AS event_date,
    floor(epoch(min(min(ts)) OVER (PARTITION BY user_id, visit_number)))::BIGINT AS visit_id,
    floor(epoch(min(ts)))::BIGINT AS visit_start_time,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'click') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS revenue_usd
FROM numbered
GROUP BY 1, 2, 3
