WITH $terms,
followed AS (
    SELECT cart.*, if(purchase.visit_start_time - cart.visit_start_time <= 604800, purchase, NULL) AS recovery
    FROM (FROM complete_sessions WHERE add_to_cart_count > 0 AND NOT converts) AS cart
    ASOF LEFT JOIN (FROM complete_sessions WHERE converts) AS purchase
        ON purchase.full_visitor_id = cart.full_visitor_id AND purchase.session_no > cart.session_no
)
SELECT
    full_visitor_id, visit_id, session_start, channel_group, add_to_cart_count,
    begin_checkout_count > 0 AS reached_checkout,
    recovery.session_start AS recovered_at,
    recovery.channel_group AS recovered_group,
    recovery.session_revenue_usd AS recovered_revenue_usd
FROM followed
