SELECT
    strptime(date_text, '%Y%m%d')::DATE AS event_date,
    date_text, full_visitor_id, visit_id, visit_number, visit_start_time, channel_grouping,
    totals.transaction_revenue, traffic_source.source, device.device_category,
    len(hits) AS hit_count
FROM web_sessions
WHERE shard_suffix BETWEEN '20160801' AND '20170801'
