export_rows AS (
    SELECT
        full_visitor_id,
        visit_id,
        md5(full_visitor_id || visit_id) AS session_key,
        try_strptime(date_text, '%Y%m%d')::DATE AS session_date,
        visit_start_time,
        make_timestamp(visit_start_time * 1000000) AS session_start,
        channel_grouping,
        CASE
            WHEN channel_grouping IN
                ('Organic Search', 'Direct', 'Referral', 'Paid Search', 'Social', 'Display', 'Affiliates')
            THEN channel_grouping
            ELSE 'Other'
        END AS channel_group,
        lower(coalesce(traffic_source.source, 'direct') || ' / ' || coalesce(traffic_source.medium, 'none')) AS channel,
        traffic_source.source AS traffic_source_source,
        traffic_source.medium AS traffic_source_medium,
        traffic_source.campaign AS traffic_source_campaign,
        device.device_category AS device_category,
        device.operating_system AS operating_system,
        coalesce(totals.transactions, 0) AS purchase_count,
        coalesce(totals.transaction_revenue, 0) AS revenue_micros,
        revenue_micros / 1e6 AS session_revenue_usd,
        hits,
        coalesce([hit.ecommerce_action.action_type FOR hit IN hits], []) AS actions,
        len(actions) AS hit_count,
        len([code FOR code IN actions IF code = '2']) AS view_item_count,
        len([code FOR code IN actions IF code = '3']) AS add_to_cart_count,
        len([code FOR code IN actions IF code IN ('5', '8')]) AS begin_checkout_count,
        shard_suffix,
        shard_suffix IS NOT DISTINCT FROM date_text AS on_time
    FROM web_sessions
),
all_sessions AS (
    SELECT DISTINCT ON (full_visitor_id, visit_id) * FROM export_rows ORDER BY visit_start_time NULLS FIRST
),
complete_sessions AS (
    SELECT
        *,
        purchase_count > 0 AS converts,
        date_trunc('month', session_date)::DATE AS month,
        coalesce(device_category, '(unknown)') AS device,
        row_number() OVER (PARTITION BY full_visitor_id ORDER BY visit_start_time, visit_id) AS session_no
    FROM all_sessions
    WHERE session_key IS NOT NULL AND visit_start_time IS NOT NULL AND session_date IS NOT NULL
),
touches AS (
    SELECT
        *,
        sum(converts::INT) OVER (PARTITION BY full_visitor_id ORDER BY session_no) - converts::INT AS journey_no
    FROM complete_sessions
),
journeys AS (
    SELECT
        full_visitor_id,
        journey_no,
        list(channel_group ORDER BY session_no) AS touched,
        bool_or(converts) AS converted,
        min(visit_start_time) AS first_start,
        max(visit_start_time) AS last_start,
        sum(if(converts, purchase_count, 0)) AS journey_purchases,
        sum(if(converts, revenue_micros, 0)) AS journey_micros
    FROM touches
    GROUP BY ALL
),
spend_lines AS (
    SELECT
        spend_date,
        cleaned AS channel,
        if(contains(cleaned, 'cpc'), 'Paid Search', if(regexp_matches(cleaned, 'cpm|display'), 'Display', 'Other'))
            AS channel_group,
        daily_spend_usd,
        coalesce(round(daily_spend_usd * 1e6), 0)::BIGINT AS spend_micros
    FROM (SELECT *, lower(regexp_replace(channel, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS cleaned FROM ad_spend)
),
fact AS (
    SELECT
        md5(activity_date || channel_group) AS channel_date_key,
        activity_date,
        channel_group,
        count(DISTINCT session_key) AS sessions,
        count(DISTINCT full_visitor_id) AS users,
        coalesce(sum(purchase_count), 0)::BIGINT AS purchases,
        coalesce(sum(earned), 0) AS revenue_micros,
        coalesce(sum(spent), 0) AS spend_micros,
        revenue_micros / 1e6 AS revenue_usd,
        spend_micros / 1e6 AS spend_usd,
        if(purchases = 0, 0, spend_usd / purchases) AS cost_per_acquisition,
        if(spend_usd = 0, 0, revenue_usd / spend_usd) AS return_on_ad_spend
    FROM (
        SELECT 'sessions' AS side, session_date AS activity_date, channel_group,
            session_key, full_visitor_id, purchase_count, revenue_micros AS earned
        FROM all_sessions
        UNION ALL BY NAME
        SELECT 'spend' AS side, spend_date AS activity_date, channel_group, spend_micros AS spent
        FROM spend_lines
    )
    GROUP BY activity_date, channel_group, if(activity_date IS NULL, side, '')
),
group_totals AS (
    SELECT
        channel_group,
        sum(sessions)::BIGINT AS sessions,
        sum(purchases)::BIGINT AS purchases,
        sum(revenue_micros) AS revenue_micros,
        sum(spend_micros) AS spend_micros,
        sum(revenue_micros) / 1e6 AS revenue_usd,
        sum(spend_micros) / 1e6 AS spend_usd
    FROM fact
    GROUP BY ALL
),
funnel AS (
    SELECT
        session_date AS activity_date,
        channel_group,
        sum(view_item_count)::BIGINT AS view_item_events,
        sum(add_to_cart_count)::BIGINT AS add_to_cart_events,
        sum(begin_checkout_count)::BIGINT AS begin_checkout_events,
        sum(purchase_count)::BIGINT AS purchase_events,
        if(view_item_events = 0, 0, add_to_cart_events / view_item_events) AS view_to_cart_rate,
        if(add_to_cart_events = 0, 0, begin_checkout_events / add_to_cart_events) AS cart_to_checkout_rate,
        if(begin_checkout_events = 0, 0, purchase_events / begin_checkout_events) AS checkout_to_purchase_rate
    FROM all_sessions
    GROUP BY session_date, channel_group
),
current_reports AS (
    SELECT DISTINCT ON (ad_group_id, spend_date)
        *,
        date_trunc('month', spend_date)::DATE AS month,
        coalesce(round(spend_usd * 1e6), 0)::BIGINT AS spend_micros
    FROM campaign_spend
    ORDER BY reported_at DESC
),
csv_fields AS (
    SELECT
        file_name,
        line_no,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
        [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN written] AS fields,
        try_strptime(fields[5], '%Y-%m-%d %H:%M:%S') AS edited,
        len(written) = 5
            AND array_to_string(written, ',') = line
            AND fields[5] IS NOT DISTINCT FROM if(year(edited) > 0, strftime(edited, '%Y-%m-%d %H:%M:%S'), NULL)
            AS valid
    FROM campaign_csv_lines
    WHERE line_no != 1 AND line != ''
),
csv_records AS (
    SELECT
        file_name,
        line_no,
        valid,
        if(valid, fields[1], NULL) AS campaign_name,
        if(valid, fields[2], NULL) AS channel,
        if(valid, fields[3], NULL) AS owner,
        if(valid, fields[4], NULL) AS budget_tier,
        if(valid, edited, NULL) AS updated_at
    FROM csv_fields
),
entries AS (
    SELECT DISTINCT ON (campaign_name, extract_date) * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at)
    FROM campaign_extracts
    WHERE campaign_name IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, channel DESC NULLS LAST, owner DESC NULLS LAST, budget_tier DESC NULLS LAST
),
versions AS (
    SELECT
        campaign_name,
        updated_at AS valid_from,
        lead(updated_at) OVER in_order AS valid_to,
        channel,
        owner,
        budget_tier,
        row_number() OVER in_order AS version_no,
        extract_date AS opened_on
    FROM entries AS entry
    WHERE updated_at > ALL (
        SELECT updated_at FROM entries WHERE campaign_name = entry.campaign_name AND extract_date < entry.extract_date
    )
    WINDOW in_order AS (PARTITION BY campaign_name ORDER BY extract_date)
),
current_entries AS (
    SELECT DISTINCT ON (campaign_name) *
    FROM csv_records
    WHERE campaign_name IS NOT NULL AND updated_at IS NOT NULL
    ORDER BY updated_at DESC, channel DESC NULLS LAST, owner DESC NULLS LAST, budget_tier DESC NULLS LAST
),
versions_with_files AS (
    SELECT campaign_name, valid_from, channel, owner, budget_tier, false AS from_csv FROM versions
    UNION ALL
    SELECT campaign_name, updated_at, channel, owner, budget_tier, true
    FROM current_entries AS entry
    WHERE updated_at > ALL (SELECT valid_from FROM versions WHERE campaign_name = entry.campaign_name)
)
