-- reads: repaired_transactions
-- First and last parsed timestamp, all rows, unreadable rows and distinct days.
SELECT MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS unparsed_rows,
       CAST(COUNT(DISTINCT CAST(transaction_date AS DATE)) AS BIGINT) AS distinct_days
FROM repaired_transactions
