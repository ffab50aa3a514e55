WITH $terms
SELECT
    shard_suffix,
    false AS missing,
    count(*) AS row_count,
    count(DISTINCT (full_visitor_id, visit_id, visit_start_time)) AS distinct_rows,
    count(*) FILTER (on_time) AS same_day_rows,
    count(*) FILTER (lag_days > 0) AS late_rows,
    max(lag_days) AS max_lag_days
FROM (
    SELECT *, if(len(shard_suffix) = 8, try_strptime(shard_suffix, '%Y%m%d'), NULL)::DATE - session_date AS lag_days
    FROM export_rows
)
GROUP BY shard_suffix
UNION ALL
SELECT strftime(day, '%Y%m%d') AS due, true, 0, 0, 0, 0, NULL
FROM generate_series(DATE '2016-08-01', DATE '2017-08-01', INTERVAL 1 DAY) AS days (day)
WHERE due NOT IN (SELECT shard_suffix FROM web_sessions)
