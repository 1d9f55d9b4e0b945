-- reads: repaired_transactions
-- Raw date texts (null included) that no accepted format reads, with their row counts.
SELECT raw_transaction_date AS raw_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM repaired_transactions WHERE transaction_date IS NULL
GROUP BY raw_transaction_date
