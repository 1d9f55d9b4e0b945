-- reads: repaired_transactions, item_lookup
-- over: landed_rows=combined_landed
-- Point-of-sale and franchise CSV rows cleaned together (one item lookup over both), with their source.
SELECT r.transaction_id, r.customer_id, r.category,
       COALESCE(r.item, l.item) AS item,
       r.p1 AS price_per_unit,
       CAST(round_even(r.q1, 0) AS BIGINT) AS quantity,
       r.t1 AS total_spent,
       r.payment_method, r.location, r.transaction_date, r.discount_applied, r.source
FROM repaired_transactions r
LEFT JOIN item_lookup l
  ON r.category = l.category AND round_even(r.p1 * 100.0, 0) / 100.0 = l.price_key
WHERE r.p1 IS NOT NULL AND r.q1 IS NOT NULL AND r.t1 IS NOT NULL AND r.transaction_date IS NOT NULL
