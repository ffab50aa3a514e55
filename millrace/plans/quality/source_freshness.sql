WITH $terms,
moments AS (
    SELECT
        unnest(['2017-08-02 06:00', '2017-08-02 07:00', '2017-08-03 00:00', '2017-08-03 01:00'])::TIMESTAMP AS as_of,
        max(session_date) AS latest_event_date
    FROM export_rows
    WHERE shard_suffix BETWEEN '20160801' AND '20170801'
)
SELECT
    *,
    (epoch(as_of) - epoch(latest_event_date)) / 3600 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 30 THEN 'warn' ELSE 'pass' END AS status
FROM moments
