-- First five distinct raw values of each text column, by the smallest transaction id at which each appears.
WITH long AS (
  UNPIVOT (SELECT transaction_id AS first_id, customer_id, category, item, payment_method, location, discount_applied FROM pos_transactions)
  ON customer_id, category, item, payment_method, location, discount_applied
  INTO NAME column_name VALUE value
), firsts AS (
  SELECT column_name, value, MIN(first_id) AS first_at FROM long GROUP BY column_name, value
)
SELECT column_name, position, value FROM (
  SELECT column_name, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY first_at, value) AS BIGINT) AS position
  FROM firsts
) WHERE position <= 5
