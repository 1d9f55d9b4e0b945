-- reads: silver_transactions
-- Distinct non-null values of every silver column.
WITH d AS (
  SELECT COUNT(DISTINCT transaction_id) AS transaction_id, COUNT(DISTINCT customer_id) AS customer_id,
         COUNT(DISTINCT category) AS category, COUNT(DISTINCT item) AS item,
         COUNT(DISTINCT price_per_unit) AS price_per_unit, COUNT(DISTINCT quantity) AS quantity,
         COUNT(DISTINCT total_spent) AS total_spent, COUNT(DISTINCT payment_method) AS payment_method,
         COUNT(DISTINCT location) AS location, COUNT(DISTINCT transaction_date) AS transaction_date,
         COUNT(DISTINCT discount_applied) AS discount_applied
  FROM silver_transactions
)
SELECT column_name, CAST(distinct_values AS BIGINT) AS distinct_values
FROM (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE distinct_values)
