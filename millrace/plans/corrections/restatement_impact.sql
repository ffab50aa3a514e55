WITH sessions_before AS (WITH $terms SELECT * FROM all_sessions),
sessions_after AS (
    WITH web_sessions AS (
        SELECT DISTINCT ON (full_visitor_id, visit_id, visit_start_time) *
        FROM (
            SELECT *, 1 AS revision FROM restated_sessions
            UNION ALL
            SELECT *, 0 FROM main.web_sessions ANTI JOIN restated_sessions USING (shard_suffix)
        )
        ORDER BY revision DESC
    ),
    $terms
    SELECT * FROM all_sessions
)
SELECT
    coalesce(was.full_visitor_id, now.full_visitor_id) AS full_visitor_id,
    coalesce(was.visit_id, now.visit_id) AS visit_id,
    if(was.channel_group IS NULL, 'added', if(now.channel_group IS NULL, 'removed', 'changed')) AS change,
    was.session_date AS old_date, now.session_date AS new_date,
    was.channel_group AS old_group, now.channel_group AS new_group,
    was.purchase_count AS old_purchases, now.purchase_count AS new_purchases,
    was.session_revenue_usd AS old_revenue_usd, now.session_revenue_usd AS new_revenue_usd
FROM sessions_before AS was
FULL JOIN sessions_after AS now
    ON was.full_visitor_id IS NOT DISTINCT FROM now.full_visitor_id AND was.visit_id IS NOT DISTINCT FROM now.visit_id
WHERE (old_date, old_group, old_purchases, old_revenue_usd)
    IS DISTINCT FROM (new_date, new_group, new_purchases, new_revenue_usd)
