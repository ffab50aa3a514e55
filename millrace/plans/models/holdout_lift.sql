WITH market_days AS (
    SELECT DISTINCT
        market_id, sales_date, round(revenue_usd * 1e6)::BIGINT AS micros, sales_date >= '2017-06-05' AS in_test
    FROM market_sales
    WHERE revenue_usd IS NOT NULL AND sales_date <= '2017-07-30'
),
growths AS (
    SELECT
        market_id,
        test_arm,
        avg(micros) FILTER (in_test) / avg(micros) FILTER (NOT in_test) AS growth,
        sum(micros) FILTER (in_test) AS test_micros
    FROM market_days JOIN markets USING (market_id)
    GROUP BY ALL
    HAVING bool_or(in_test) AND sum(micros) FILTER (NOT in_test) > 0
),
arms AS (
    SELECT
        test_arm,
        count(*) AS market_count,
        avg(growth) AS mean_growth,
        var_samp(growth) / count(*) AS variance,
        sum(test_micros) / 1e6 AS test_revenue
    FROM growths
    GROUP BY ALL
),
control_spend AS (
    SELECT
        if(channel ILIKE '%cpc%', 'Paid Search', if(regexp_matches(lower(channel), 'cpm|display'), 'Display', ''))
            AS channel_group,
        sum(round(spend_usd * 1e6)::BIGINT) / 1e6 AS spent
    FROM market_spend
    JOIN growths USING (market_id)
    JOIN market_days USING (market_id)
    WHERE test_arm = 'control' AND in_test AND spend_date = sales_date
    GROUP BY ALL
)
SELECT
    channel_group,
    control.market_count AS control_markets,
    paused.market_count AS paused_markets,
    control.mean_growth AS control_growth,
    paused.mean_growth AS paused_growth,
    sqrt(control.variance + paused.variance) AS growth_gap_error,
    if(control_growth = 0, 0, (control_growth - paused_growth) / control_growth) AS lift_share,
    coalesce(spent, 0) AS spend_usd,
    lift_share * control.test_revenue AS added_revenue_usd,
    if(spend_usd = 0, 0, added_revenue_usd / spend_usd) AS incremental_return
FROM (VALUES ('Paid Search', 'search_off'), ('Display', 'display_off')) AS paid (channel_group, paused_arm)
JOIN arms AS paused ON paused.test_arm = paused_arm
JOIN arms AS control ON control.test_arm = 'control'
LEFT JOIN control_spend USING (channel_group)
