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
SELECT * EXCLUDE (revenue_micros, spend_micros) FROM fact
