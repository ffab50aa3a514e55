WITH $terms
SELECT
    full_visitor_id,
    visit_id,
    count(*) AS pieces,
    first(session_date ORDER BY visit_start_time NULLS FIRST) AS session_date,
    first(session_start ORDER BY visit_start_time NULLS FIRST) AS session_start,
    first(channel_group ORDER BY visit_start_time NULLS FIRST) AS channel_group,
    sum(hit_count)::BIGINT AS hit_count,
    sum(view_item_count)::BIGINT AS view_item_count,
    sum(add_to_cart_count)::BIGINT AS add_to_cart_count,
    sum(begin_checkout_count)::BIGINT AS begin_checkout_count,
    sum(purchase_count)::BIGINT AS purchase_count,
    sum(revenue_micros) / 1e6 AS session_revenue_usd
FROM (SELECT DISTINCT ON (full_visitor_id, visit_id, visit_start_time) * FROM export_rows WHERE session_key IS NOT NULL)
GROUP BY ALL
