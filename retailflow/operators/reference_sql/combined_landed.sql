-- reads: bronze_csv_ingest
-- Point-of-sale rows and franchise CSV rows together, each with its source.
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       payment_method, location, transaction_date, discount_applied, load_id, landed_at, 'pos' AS source
FROM pos_transactions
UNION ALL
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       payment_method, location, transaction_date, discount_applied,
       CAST(NULL AS BIGINT) AS load_id, CAST(NULL AS TIMESTAMP) AS landed_at, 'csv' AS source
FROM bronze_csv_ingest
