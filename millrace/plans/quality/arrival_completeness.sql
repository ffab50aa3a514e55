WITH $terms,
lags AS (
    SELECT
        if(length(shard_suffix) = 8, try_strptime(shard_suffix, '%Y%m%d')::DATE, NULL) - session_date AS lag_days,
        count(*) AS sessions,
        sum(revenue_micros) AS micros
    FROM all_sessions
    GROUP BY ALL
)
SELECT
    lag_days,
    sessions,
    micros / 1e6 AS revenue_usd,
    sum(sessions) OVER so_far / sum(sessions) OVER () AS session_share_so_far,
    coalesce(sum(micros) OVER so_far / nullif(sum(micros) OVER (), 0), 0) AS revenue_share_so_far
FROM lags
WINDOW so_far AS (ORDER BY lag_days NULLS LAST)
