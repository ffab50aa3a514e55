WITH $terms,
named AS (
    SELECT unnest(['Organic Search', 'Direct', 'Referral', 'Paid Search', 'Social', 'Display', 'Affiliates']) AS name
),
both_sides (side, raw_value, likely_group, channel_group, micros, day) AS (
    SELECT 'sessions', channel_grouping, name, channel_group, revenue_micros, session_date
    FROM all_sessions
    LEFT JOIN named ON lower(name) = lower(regexp_replace(channel_grouping, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
    UNION ALL
    SELECT 'spend', channel, NULL, channel_group, spend_micros, spend_date FROM spend_lines
)
SELECT side, raw_value, likely_group,
    count(*) AS row_count, sum(micros) / 1e6 AS amount_usd, min(day) AS first_date, max(day) AS last_date
FROM both_sides
WHERE channel_group = 'Other'
GROUP BY ALL
