WITH attempts AS (
    SELECT run_no, outcome.*
    FROM range(1, 3) AS runs (run_no), LATERAL (
        WITH web_sessions AS (
            FROM main.web_sessions WHERE run_no = 2 OR shard_suffix BETWEEN '20160801' AND '20170801'
        ),
        ad_spend AS (FROM main.ad_spend WHERE run_no = 2 OR spend_date BETWEEN DATE '2016-08-01' AND DATE '2017-07-31'),
        $terms
        SELECT
            (
                SELECT 2 * (count(DISTINCT session_key) < count(session_key))::INT
                    + 2 * (count(session_key) < count(*))::INT
                    + (count(session_date) < count(*))::INT
                    + (count(full_visitor_id) < count(*))::INT
                FROM all_sessions
            ) + (
                SELECT (count(spend_date) < count(*))::INT + (count(channel) < count(*))::INT FROM spend_lines
            ) AS failed_tests,
            count(*) AS fact_rows,
            sum(sessions)::BIGINT AS fact_sessions,
            sum(revenue_micros) / 1e6 AS fact_revenue_usd
        FROM fact
    ) AS outcome
)
SELECT
    attempt.run_no,
    if(attempt.failed_tests = 0, 'published', 'stopped') AS status,
    attempt.failed_tests::BIGINT AS failed_tests,
    coalesce(last_good.fact_rows, 0) AS published_rows,
    coalesce(last_good.fact_sessions, 0) AS published_sessions,
    coalesce(last_good.fact_revenue_usd, 0) AS published_revenue_usd
FROM attempts AS attempt
ASOF LEFT JOIN (FROM attempts WHERE failed_tests = 0) AS last_good ON last_good.run_no <= attempt.run_no
