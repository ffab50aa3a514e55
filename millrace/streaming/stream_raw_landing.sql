WITH $terms
SELECT
    shard_suffix,
    session_date AS event_date,
    count(*) AS row_count,
    sum(hit_count)::BIGINT AS hit_count,
    sum(revenue_micros)::BIGINT AS revenue_micros
FROM export_rows
GROUP BY ALL
