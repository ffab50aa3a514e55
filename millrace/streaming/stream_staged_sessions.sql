WITH $terms
SELECT
    full_visitor_id, visit_id, session_key, session_date, session_start, channel, channel_group,
    view_item_count, add_to_cart_count, begin_checkout_count, purchase_count, session_revenue_usd
FROM all_sessions
