WITH $terms
SELECT * FROM csv_records
