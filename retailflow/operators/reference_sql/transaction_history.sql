-- reads: repaired_transactions
-- The periods in which a transaction's cleaned version stayed the same.
WITH versions AS (
  SELECT DISTINCT r.raw_transaction_id AS id, r.load_id, CAST(l.delivered_at AS TIMESTAMP) AS delivered_at,
         CASE WHEN r.p1 IS NOT NULL AND r.q1 IS NOT NULL AND r.t1 IS NOT NULL AND r.transaction_date IS NOT NULL
              THEN {'transaction_id': r.transaction_id, 'customer_id': r.customer_id, 'category': r.category, 'item': r.item,
                    'price_per_unit': r.p1, 'quantity': CAST(round_even(r.q1, 0) AS BIGINT), 'total_spent': r.t1,
                    'payment_method': r.payment_method, 'location': r.location, 'transaction_date': r.transaction_date,
                    'discount_applied': r.discount_applied} END AS state
  FROM repaired_transactions r JOIN txn_loads l ON r.load_id = l.load_id
  WHERE l.source = 'pos_feed'
), compared AS (
  SELECT *, LAG(state) OVER (PARTITION BY id ORDER BY delivered_at, load_id) AS before FROM versions
), periods AS (
  SELECT *, LEAD(delivered_at) OVER (PARTITION BY id ORDER BY delivered_at, load_id) AS valid_to
  FROM compared WHERE state IS DISTINCT FROM before
)
SELECT state.transaction_id AS transaction_id, state.customer_id AS customer_id, state.category AS category, state.item AS item,
       state.price_per_unit AS price_per_unit, state.quantity AS quantity, state.total_spent AS total_spent,
       state.payment_method AS payment_method, state.location AS location, state.transaction_date AS transaction_date,
       state.discount_applied AS discount_applied, load_id, delivered_at AS valid_from, valid_to
FROM periods WHERE state IS NOT NULL
