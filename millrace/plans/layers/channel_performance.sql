WITH $terms
SELECT * EXCLUDE (revenue_micros, spend_micros) FROM fact
