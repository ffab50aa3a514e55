WITH $terms,
matched AS (
    SELECT *, CASE
        WHEN valid_from IS NOT NULL THEN 'matched'
        WHEN traffic_source_campaign IN (SELECT campaign_name FROM versions) THEN 'before_first_version'
        ELSE 'unlisted'
    END AS match_status
    FROM complete_sessions
    LEFT JOIN versions
        ON campaign_name = traffic_source_campaign
        AND valid_from <= session_start
        AND session_start < coalesce(valid_to, 'infinity')
    WHERE traffic_source_campaign != '(not set)'
)
SELECT
    match_status, owner, budget_tier,
    count(DISTINCT traffic_source_campaign) AS campaigns,
    count(*) AS sessions,
    sum(purchase_count)::BIGINT AS purchases,
    sum(revenue_micros) / 1e6 AS revenue_usd
FROM matched
GROUP BY ALL
