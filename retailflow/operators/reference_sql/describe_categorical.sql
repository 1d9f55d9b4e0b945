-- reads: silver_transactions
-- Per text column of silver: non-null count, distinct values, most frequent value (ties: smallest) and its count.
WITH long AS (
  UNPIVOT (SELECT transaction_id, customer_id, category, item, payment_method, location, discount_applied FROM silver_transactions)
  ON transaction_id, customer_id, category, item, payment_method, location, discount_applied
  INTO NAME column_name VALUE value
), counts AS (
  SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM counts
)
SELECT column_name, CAST(SUM(n) AS BIGINT) AS count, CAST(COUNT(*) AS BIGINT) AS distinct_values,
       MAX(value) FILTER (WHERE rk = 1) AS top, CAST(MAX(n) FILTER (WHERE rk = 1) AS BIGINT) AS freq
FROM ranked GROUP BY column_name
