WITH $terms,
grid AS (
    SELECT *, unnest(generate_series(DATE '2016-08-01', DATE '2017-07-31', INTERVAL 1 DAY))::DATE AS spend_date
    FROM (SELECT DISTINCT channel, channel_group FROM spend_lines WHERE channel_group != 'Other')
),
days AS (
    SELECT spend_date, channel, channel_group,
        count(spend_micros) AS line_count,
        coalesce(sum(spend_micros), 0) / 1e6 AS spend_usd,
        count(spend_micros) = 0 AS missing
    FROM grid LEFT JOIN spend_lines USING (spend_date, channel, channel_group)
    GROUP BY ALL
),
runs AS (
    SELECT *, spend_date - row_number() OVER (PARTITION BY channel, missing ORDER BY spend_date)::INT AS run FROM days
)
SELECT * EXCLUDE (run), if(missing, count(*) OVER (PARTITION BY channel, missing, run), 0) AS gap_days
FROM runs
