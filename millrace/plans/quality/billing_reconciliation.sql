WITH $terms
SELECT
    date_trunc('month', spend_date)::DATE AS month,
    CASE
        WHEN lower(channel) LIKE '%cpc%' THEN 'Paid Search'
        WHEN regexp_matches(lower(channel), 'cpm|display') THEN 'Display'
        ELSE 'Other'
    END AS channel_group,
    sum(billed) / 1e6 AS billed_usd,
    sum(reported) / 1e6 AS reported_usd,
    sum(billed - reported) / 1e6 AS unreported_usd
FROM (
    SELECT spend_date, channel, spend_micros AS billed, 0 AS reported FROM spend_lines
    UNION ALL
    SELECT spend_date, channel, 0, spend_micros FROM current_reports
)
GROUP BY ALL
