WITH $terms
SELECT * EXCLUDE (revenue_micros, spend_micros) FROM fact WHERE activity_date IS NOT NULL
