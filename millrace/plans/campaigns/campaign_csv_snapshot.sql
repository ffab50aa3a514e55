WITH $terms
SELECT
    campaign_name,
    valid_from,
    lead(valid_from) OVER (PARTITION BY campaign_name ORDER BY valid_from) AS valid_to,
    channel, owner, budget_tier, from_csv
FROM versions_with_files
