"""Table and field descriptions for the data catalogs. A field has the same definition in every table."""

TABLE_DESCRIPTIONS = {
    "raw_sessions": "The session export as delivered: one row per visit and day, copies and nested hits included.",
    "raw_spend": "The billing lines of the look-back period as delivered, several per day and channel.",
    "staged_sessions": "One flat, typed row per visit: its earliest export row, with funnel counts from the hits.",
    "staged_spend": "A view of every billing line with its channel in normal spelling and its channel group.",
    "sessions_with_channel": "A view of the staged sessions with their source and medium label and channel group.",
    "channel_performance": "What each channel group brought in and cost on each day.",
    "conversion_funnel": "Each channel group's daily events from item view to purchase, and the rates between them.",
}

FIELD_DESCRIPTIONS = {
    # Raw sessions
    "event_date": "The shop's local day of the row, read from date_text. The table is stored by it.",
    "date_text": "The shop's local day as exported, in the form yyyyMMdd; not always the UTC day of the start.",
    "full_visitor_id": "The browser's id, as text because leading zeros matter.",
    "visit_id": "The visit's id, which is unique only together with the visitor.",
    "visit_number": "The browser's own count of its visits, which is unreliable.",
    "visit_start_time": "When the row starts, in seconds since 1970 UTC. A visit cut at midnight has two starts.",
    "channel_grouping": "The channel name that the export gave the visit, in any spelling.",
    "totals.pageviews": "The number of pages viewed; mostly null in place of 0.",
    "totals.time_on_site": "The time spent on the site, in seconds; mostly null in place of 0.",
    "totals.transactions": "The number of purchases as exported; mostly null in place of 0.",
    "totals.transaction_revenue": "The revenue of the purchases, in millionths of a dollar; mostly null in place of 0.",
    "traffic_source.source": "The site or network that the visitor came from, as exported.",
    "traffic_source.medium": "The kind of link that was followed, such as organic, cpc or referral, as exported.",
    "traffic_source.campaign": "The campaign that the link was tagged with, as exported; '(not set)' if untagged.",
    "traffic_source.keyword": "The search term that led to the visit.",
    "traffic_source.referral_path": "The path of the referring page on its site.",
    "device.device_category": "The kind of device as exported: desktop, mobile or tablet.",
    "device.operating_system": "The operating system that the browser reported.",
    "device.browser": "The name of the browser.",
    "hits.hit_number": "The number that the tracker gave the hit. Its place in the list decides the order.",
    "hits.time_ms": "When the hit happened, in milliseconds since the row's start.",
    "hits.hit_type": "PAGE for a page view, EVENT for any other interaction.",
    "hits.page.page_path": "The path of the page on which the hit happened.",
    "hits.ecommerce_action.action_type": "The shopping step: 0 none, 1 list click, 2 item view, 3 add to cart,"
    " 4 remove from cart, 5 checkout, 6 purchase, 7 refund, 8 checkout option.",
    # Spend
    "spend_date": "The day that the billing line is for.",
    "channel": "The network or source and the medium, as 'source / medium'; in lower case beyond the raw layer.",
    "daily_spend_usd": "The amount of the billing line, in dollars; negative for a credit.",
    # Sessions
    "session_key": "The MD5 of visitor and visit id; null if either is.",
    "user_pseudo_id": "The visitor, that is the browser's id.",
    "session_date": "The shop's local day on which the session began.",
    "session_start": "When the session began, in UTC.",
    "device_category": "The kind of device that the session used.",
    "operating_system": "The operating system that the session used.",
    "traffic_source_source": "The site or network that the session came from.",
    "traffic_source_medium": "The kind of link that the session came by.",
    "traffic_source_campaign": "The campaign that the session came from; '(not set)' if none.",
    "session_revenue_usd": "The session's revenue, in dollars; 0 without a purchase.",
    "purchase_count": "The session's number of purchases, by the export's totals.",
    "view_item_count": "The session's hits that viewed an item.",
    "add_to_cart_count": "The session's hits that added an item to the cart.",
    "begin_checkout_count": "The session's hits that were a checkout step or chose a checkout option.",
    "channel_group": "One of the seven named channel groups, or Other.",
    # Facts
    "channel_date_key": "The MD5 of day and channel group, which identifies a row in both facts.",
    "activity_date": "The day of the sessions and the spend.",
    "sessions": "The number of distinct session keys.",
    "users": "The number of distinct visitors. It cannot be added up over days or groups.",
    "purchases": "The purchases of all sessions.",
    "revenue_usd": "The revenue of all sessions, in dollars.",
    "spend_usd": "The billed spend less credits, in dollars.",
    "cost_per_acquisition": "Spend per purchase, in dollars; 0 without purchases.",
    "return_on_ad_spend": "Revenue per dollar spent; 0 without spend.",
    "view_item_events": "The item views of all sessions.",
    "add_to_cart_events": "The additions to a cart of all sessions.",
    "begin_checkout_events": "The checkout steps of all sessions.",
    "purchase_events": "The purchases of all sessions, as the funnel's last step.",
    "view_to_cart_rate": "Additions to a cart per item view; 0 without views, and possibly above 1.",
    "cart_to_checkout_rate": "Checkout steps per addition to a cart; 0 without additions, and possibly above 1.",
    "checkout_to_purchase_rate": "Purchases per checkout step; 0 without checkouts, and possibly above 1.",
}
