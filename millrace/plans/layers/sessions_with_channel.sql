WITH $terms
SELECT
    session_key, full_visitor_id AS user_pseudo_id, session_date, session_start,
    device_category, channel, channel_group, traffic_source_campaign,
    view_item_count, add_to_cart_count, begin_checkout_count, purchase_count, session_revenue_usd
FROM all_sessions
