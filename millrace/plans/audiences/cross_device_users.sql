WITH RECURSIVE $terms,
links AS (
    SELECT DISTINCT full_visitor_id, account_id
    FROM web_sessions
    WHERE full_visitor_id IS NOT NULL AND account_id IS NOT NULL
),
reached (full_visitor_id, origin) AS (
    SELECT full_visitor_id, full_visitor_id FROM web_sessions WHERE full_visitor_id IS NOT NULL
    UNION
    SELECT onward.full_visitor_id, origin
    FROM reached JOIN links USING (full_visitor_id) JOIN links AS onward USING (account_id)
    WHERE origin < onward.full_visitor_id
),
members AS (SELECT full_visitor_id, min(origin) AS person_id FROM reached GROUP BY ALL),
persons AS (
    SELECT person_id, count(DISTINCT full_visitor_id) AS person_visitors, count(DISTINCT account_id) AS person_accounts
    FROM members LEFT JOIN links USING (full_visitor_id)
    GROUP BY ALL
),
revenue AS (
    SELECT person_id, sum(revenue_micros) / 1e6 AS person_revenue_usd
    FROM members JOIN all_sessions USING (full_visitor_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN persons USING (person_id) JOIN revenue USING (person_id)
