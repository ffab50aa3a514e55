WITH $terms,
players AS (
    SELECT channel_group, count(*) AS journeys, count(*) FILTER (converted) AS conversions
    FROM (SELECT unnest(list_distinct(touched)) AS channel_group, converted FROM journeys)
    GROUP BY ALL
),
coalitions AS (
    SELECT names, list_filter(names, lambda name, place: (subset >> (place - 1)) & 1 = 1) AS members
    FROM (SELECT list(channel_group) AS names, unnest(range(1 << count(*))) AS subset FROM players)
),
valued AS (
    SELECT list_sort(members) AS members, len(names)::INT AS size, coalesce(avg(converted::INT), 0) AS worth
    FROM coalitions LEFT JOIN journeys ON list_has_all(members, touched)
    GROUP BY ALL
),
joinings AS (
    SELECT *, list_filter(members, lambda name: name != channel_group) AS others
    FROM (SELECT *, unnest(members) AS channel_group FROM valued)
)
SELECT channel_group, journeys, conversions,
    fsum(
        (joinings.worth - valued.worth)
        * factorial(len(others)::INT) * factorial(valued.size - len(others)::INT - 1) / factorial(valued.size)
    ) AS shapley_value
FROM joinings JOIN valued ON valued.members = joinings.others JOIN players USING (channel_group)
GROUP BY ALL
