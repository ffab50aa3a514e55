WITH $terms
SELECT * EXCLUDE (version_no, opened_on) FROM versions
