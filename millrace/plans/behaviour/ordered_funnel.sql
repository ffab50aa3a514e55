WITH $terms,
spelt AS (
    SELECT *, array_to_string([code FOR code IN actions IF code IN ('2', '3', '5', '6', '8')], '') AS codes
    FROM complete_sessions
)
SELECT
    channel_group,
    device AS device_category,
    count(*) AS sessions,
    count(*) FILTER (regexp_matches(codes, '2')) AS viewed,
    count(*) FILTER (regexp_matches(codes, '2.*3')) AS carted,
    count(*) FILTER (regexp_matches(codes, '2.*3.*[58]')) AS checked_out,
    count(*) FILTER (regexp_matches(codes, '2.*3.*[58].*6')) AS purchased,
    if(viewed = 0, 0, purchased / viewed) AS completion_rate
FROM spelt
GROUP BY 1, 2
