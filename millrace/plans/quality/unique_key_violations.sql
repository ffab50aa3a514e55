WITH $terms
SELECT layer, session_key, count(*) AS occurrences, count(DISTINCT (full_visitor_id, visit_id)) AS distinct_visits
FROM (SELECT 'raw' AS layer, * FROM export_rows UNION ALL SELECT 'staged', * FROM all_sessions)
WHERE session_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
