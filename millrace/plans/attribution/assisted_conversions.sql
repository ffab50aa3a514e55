WITH $terms,
assists AS (
    SELECT
        sale.full_visitor_id, sale.visit_id, sale.revenue_micros,
        sale.channel_group AS closing_group,
        coalesce(helper.channel_group, '(none)') AS assisting_group,
        min(sale.visit_start_time - helper.visit_start_time) AS lead_seconds
    FROM complete_sessions AS sale
    LEFT JOIN complete_sessions AS helper
        ON helper.full_visitor_id = sale.full_visitor_id
        AND helper.visit_start_time < sale.visit_start_time
        AND helper.visit_start_time >= sale.visit_start_time - 2592000
    WHERE sale.converts
    GROUP BY ALL
)
SELECT assisting_group, closing_group,
    count(*) AS conversions,
    sum(revenue_micros) / 1e6 AS revenue_usd,
    sum(lead_seconds) / count(*) AS mean_lead_seconds
FROM assists
GROUP BY ALL
