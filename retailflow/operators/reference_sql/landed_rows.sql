-- The landed point-of-sale rows that silver cleaning starts from.
SELECT transaction_id, customer_id, category, item, price_per_unit, quantity, total_spent,
       payment_method, location, transaction_date, discount_applied, load_id, landed_at, 'pos' AS source
FROM pos_transactions
