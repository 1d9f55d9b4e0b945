-- Rows repeating an earlier row over all 13 columns and over the 11 business columns (nulls equal).
WITH every AS (
  SELECT COUNT(*) AS c FROM pos_transactions
  GROUP BY transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
           payment_method, location, transaction_date, discount_applied, load_id, landed_at
), business AS (
  SELECT COUNT(*) AS c FROM pos_transactions
  GROUP BY transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
           payment_method, location, transaction_date, discount_applied
)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM pos_transactions) AS total_rows,
       (SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) FROM every) AS duplicate_rows_all,
       (SELECT CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) FROM business) AS duplicate_rows_business
