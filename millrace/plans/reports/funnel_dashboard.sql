WITH $terms,
days AS (
    SELECT activity_date, sum(COLUMNS('_events$'))::BIGINT
    FROM funnel
    WHERE activity_date BETWEEN DATE '2016-11-01' AND DATE '2016-12-31'
        AND channel_group IN ('Paid Search', 'Display', 'Referral')
    GROUP BY ROLLUP (activity_date)
    HAVING count(*) > 0
)
SELECT
    *,
    if(view_item_events = 0, 0, add_to_cart_events / view_item_events) AS view_to_cart_rate,
    if(add_to_cart_events = 0, 0, begin_checkout_events / add_to_cart_events) AS cart_to_checkout_rate,
    if(begin_checkout_events = 0, 0, purchase_events / begin_checkout_events) AS checkout_to_purchase_rate
FROM days
