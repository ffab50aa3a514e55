WITH $terms,
counted AS (
    SELECT
        unnest([channel_group, 'All']) AS channel_group,
        [view_item_count, add_to_cart_count, begin_checkout_count, purchase_count] AS counts
    FROM all_sessions
),
stages AS (
    SELECT channel_group, stage_no, ['view', 'cart', 'checkout', 'purchase'][stage_no] AS stage,
        sum(events)::BIGINT AS events,
        count(*) FILTER (events > 0) AS sessions_reaching
    FROM (SELECT channel_group, unnest(range(1, 5)) AS stage_no, unnest(counts) AS events FROM counted)
    GROUP BY ALL
)
SELECT
    *,
    if(stage_no > 1, coalesce(events / nullif(lag(events) OVER in_order, 0), 0), NULL) AS rate_from_previous,
    if(stage_no > 1, coalesce(events / nullif(first_value(events) OVER in_order, 0), 0), NULL) AS rate_from_view
FROM stages
WINDOW in_order AS (PARTITION BY channel_group ORDER BY stage_no)
