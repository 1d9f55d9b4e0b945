-- reads: silver_transactions
-- Silver row count beside its number of distinct transaction ids.
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS unique_transaction_ids
FROM silver_transactions
