-- reads: silver_transactions
-- True nulls per column of the landed rows (layer raw) and of the silver rows (layer silver).
WITH raw AS (
  SELECT COUNT(*) - COUNT(transaction_id) AS transaction_id, COUNT(*) - COUNT(customer_id) AS customer_id,
         COUNT(*) - COUNT(category) AS category, COUNT(*) - COUNT(item) AS item,
         COUNT(*) - COUNT(price_per_unit) AS price_per_unit, COUNT(*) - COUNT(quantity) AS quantity,
         COUNT(*) - COUNT(total_spent) AS total_spent, COUNT(*) - COUNT(payment_method) AS payment_method,
         COUNT(*) - COUNT(location) AS location, COUNT(*) - COUNT(transaction_date) AS transaction_date,
         COUNT(*) - COUNT(discount_applied) AS discount_applied, COUNT(*) - COUNT(load_id) AS load_id,
         COUNT(*) - COUNT(landed_at) AS landed_at
  FROM pos_transactions
), clean AS (
  SELECT COUNT(*) - COUNT(transaction_id) AS transaction_id, COUNT(*) - COUNT(customer_id) AS customer_id,
         COUNT(*) - COUNT(category) AS category, COUNT(*) - COUNT(item) AS item,
         COUNT(*) - COUNT(price_per_unit) AS price_per_unit, COUNT(*) - COUNT(quantity) AS quantity,
         COUNT(*) - COUNT(total_spent) AS total_spent, COUNT(*) - COUNT(payment_method) AS payment_method,
         COUNT(*) - COUNT(location) AS location, COUNT(*) - COUNT(transaction_date) AS transaction_date,
         COUNT(*) - COUNT(discount_applied) AS discount_applied
  FROM silver_transactions
)
SELECT 'raw' AS layer, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT raw ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'silver' AS layer, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT clean ON COLUMNS(*) INTO NAME column_name VALUE null_count)
