-- Transactions delivered under more than one load, with delivery and distinct-version counts.
WITH versions AS (
  SELECT transaction_id, COUNT(*) AS versions FROM (
    SELECT DISTINCT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
                    payment_method, location, transaction_date, discount_applied
    FROM pos_transactions
  ) GROUP BY transaction_id
), loads AS (
  SELECT transaction_id, COUNT(DISTINCT load_id) AS deliveries, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
  FROM pos_transactions GROUP BY transaction_id
)
SELECT l.transaction_id, CAST(l.deliveries AS BIGINT) AS deliveries, CAST(v.versions AS BIGINT) AS versions,
       l.first_landed_at, l.last_landed_at
FROM loads l JOIN versions v ON l.transaction_id = v.transaction_id
WHERE l.deliveries > 1
