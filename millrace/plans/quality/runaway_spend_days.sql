WITH $terms,
days AS (
    SELECT spend_date, channel_group, sum(spend_micros) / 1e6 AS spend_usd
    FROM spend_lines
    GROUP BY ALL
    HAVING spend_usd > 0
)
SELECT today.*, median(earlier.spend_usd) AS usual_usd, today.spend_usd - usual_usd AS excess_usd
FROM days AS today
JOIN days AS earlier
    ON earlier.channel_group = today.channel_group AND today.spend_date - earlier.spend_date BETWEEN 1 AND 28
GROUP BY today.spend_date, today.channel_group, today.spend_usd
HAVING count(*) >= 7 AND today.spend_usd > 3 * usual_usd
