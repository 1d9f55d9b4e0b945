-- reads: repaired_transactions
-- Rows per whole days between the event day and the landing day (null for unreadable dates).
SELECT CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(landed_at AS DATE)) AS BIGINT) AS lateness_days,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM repaired_transactions GROUP BY 1
