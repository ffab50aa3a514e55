WITH $terms
SELECT
    array_to_string(names, ' > ') AS path,
    len(names) AS steps,
    count(*) AS journeys,
    count(*) FILTER (converted) AS conversions,
    sum(journey_micros) / 1e6 AS revenue_usd,
    count(*) FILTER (converted) / count(*) AS conversion_rate,
    sum(last_start - first_start) FILTER (converted) / count(*) FILTER (converted) AS mean_seconds_to_convert
FROM (
    SELECT *, list_filter(touched, lambda name, place: place = 1 OR name != touched[place - 1]) AS names FROM journeys
)
GROUP BY 1, 2
