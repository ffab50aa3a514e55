WITH $terms,
extract_dates AS (
    SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
    FROM (SELECT DISTINCT extract_date FROM campaign_extracts)
),
expected AS (
    SELECT campaign_name, next_date AS extract_date
    FROM entries JOIN extract_dates USING (extract_date)
    WHERE next_date IS NOT NULL
),
seen AS (FROM entries FULL JOIN expected USING (campaign_name, extract_date))
SELECT
    seen.extract_date,
    seen.campaign_name,
    CASE
        WHEN seen.updated_at IS NULL THEN 'removed'
        WHEN seen.updated_at < valid_from THEN 'stale'
        WHEN seen.updated_at = valid_from
            AND (seen.channel, seen.owner, seen.budget_tier)
                IS DISTINCT FROM (versions.channel, versions.owner, versions.budget_tier)
        THEN 'silent_edit'
    END AS finding,
    valid_from AS open_valid_from
FROM seen
ASOF JOIN versions ON versions.campaign_name = seen.campaign_name AND versions.opened_on < seen.extract_date
WHERE finding IS NOT NULL
