-- For each transaction id, its row from the latest point-of-sale delivery (by delivered_at, then
-- load_id); identical copies within a delivery count once.
WITH versions AS (
  SELECT DISTINCT p.transaction_id, p.customer_id, p.category, p.item, p.price_per_unit, p.quantity, p.total_spent,
         p.payment_method, p.location, p.transaction_date, p.discount_applied, p.load_id, l.delivered_at
  FROM pos_transactions p JOIN txn_loads l ON p.load_id = l.load_id
  WHERE l.source = 'pos_feed'
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, load_id DESC) AS rn FROM versions
)
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       payment_method, location, transaction_date, discount_applied, load_id,
       CAST(NULL AS TIMESTAMP) AS landed_at, 'pos' AS source
FROM ranked WHERE rn = 1
