WITH $terms
SELECT
    string_split([hit.page.page_path FOR hit IN hits IF hit.hit_type = 'PAGE'][1], '?')[1] AS landing_page,
    channel_group,
    count(*) AS sessions,
    count(*) FILTER (hit_count = 1) AS bounces,
    count(*) FILTER (converts) AS converting_sessions,
    sum(revenue_micros) / 1e6 AS revenue_usd,
    bounces / sessions AS bounce_rate,
    converting_sessions / sessions AS conversion_rate
FROM complete_sessions
GROUP BY 1, 2
