WITH $terms
SELECT
    session_date AS event_date,
    count(*) AS row_count,
    sum(hit_count)::BIGINT AS hit_count,
    sum(revenue_micros)::BIGINT AS revenue_micros
FROM export_rows
WHERE shard_suffix BETWEEN '20170101' AND '20170630'
GROUP BY ALL
