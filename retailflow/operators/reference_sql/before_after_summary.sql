-- reads: silver_transactions
-- Per business column: type and non-null count in the landed rows and in silver, with both row counts.
WITH raw_types AS (
  SELECT column_name, ordinal_position AS position,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS raw_type
  FROM information_schema.columns
  WHERE table_name = 'pos_transactions'
    AND column_name IN ('transaction_id', 'customer_id', 'category', 'item', 'price_per_unit', 'quantity', 'total_spent',
                        'payment_method', 'location', 'transaction_date', 'discount_applied')
), raw_nn AS (
  UNPIVOT (
    SELECT COUNT(transaction_id) AS transaction_id, COUNT(customer_id) AS customer_id, COUNT(category) AS category,
           COUNT(item) AS item, COUNT(price_per_unit) AS price_per_unit, COUNT(quantity) AS quantity,
           COUNT(total_spent) AS total_spent, COUNT(payment_method) AS payment_method, COUNT(location) AS location,
           COUNT(transaction_date) AS transaction_date, COUNT(discount_applied) AS discount_applied
    FROM pos_transactions
  ) ON COLUMNS(*) INTO NAME column_name VALUE raw_non_null
), clean_types AS (
  UNPIVOT (
    SELECT typeof(transaction_id) AS transaction_id, typeof(customer_id) AS customer_id, typeof(category) AS category,
           typeof(item) AS item, typeof(price_per_unit) AS price_per_unit, typeof(quantity) AS quantity,
           typeof(total_spent) AS total_spent, typeof(payment_method) AS payment_method, typeof(location) AS location,
           typeof(transaction_date) AS transaction_date, typeof(discount_applied) AS discount_applied
    FROM silver_transactions LIMIT 1
  ) ON COLUMNS(*) INTO NAME column_name VALUE duck_type
), clean_nn AS (
  UNPIVOT (
    SELECT COUNT(transaction_id) AS transaction_id, COUNT(customer_id) AS customer_id, COUNT(category) AS category,
           COUNT(item) AS item, COUNT(price_per_unit) AS price_per_unit, COUNT(quantity) AS quantity,
           COUNT(total_spent) AS total_spent, COUNT(payment_method) AS payment_method, COUNT(location) AS location,
           COUNT(transaction_date) AS transaction_date, COUNT(discount_applied) AS discount_applied
    FROM silver_transactions
  ) ON COLUMNS(*) INTO NAME column_name VALUE clean_non_null
)
SELECT r.column_name, r.raw_type, CAST(rn.raw_non_null AS BIGINT) AS raw_non_null,
       CASE ct.duck_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                         WHEN 'DOUBLE' THEN 'double' ELSE lower(ct.duck_type) END AS clean_type,
       CAST(cn.clean_non_null AS BIGINT) AS clean_non_null,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM pos_transactions) AS raw_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM silver_transactions) AS clean_rows
FROM raw_types r
JOIN raw_nn rn ON rn.column_name = r.column_name
LEFT JOIN clean_types ct ON ct.column_name = r.column_name
LEFT JOIN clean_nn cn ON cn.column_name = r.column_name
