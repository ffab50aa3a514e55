WITH $terms
SELECT
    session_key, full_visitor_id AS user_pseudo_id, session_date, session_start,
    channel_grouping, device_category, operating_system,
    traffic_source_source, traffic_source_medium, traffic_source_campaign,
    session_revenue_usd, purchase_count, view_item_count, add_to_cart_count, begin_checkout_count
FROM all_sessions
