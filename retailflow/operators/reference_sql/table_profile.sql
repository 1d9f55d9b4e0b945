-- Per landed column in schema order: position, Spark type name, non-null count, and the row count.
WITH cols AS (
  SELECT ordinal_position AS position, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'pos_transactions'
), nn AS (
  UNPIVOT (
    SELECT COUNT(transaction_id) AS transaction_id, COUNT(customer_id) AS customer_id, COUNT(category) AS category,
           COUNT(item) AS item, COUNT(price_per_unit) AS price_per_unit, COUNT(quantity) AS quantity,
           COUNT(total_spent) AS total_spent, COUNT(payment_method) AS payment_method, COUNT(location) AS location,
           COUNT(transaction_date) AS transaction_date, COUNT(discount_applied) AS discount_applied,
           COUNT(load_id) AS load_id, COUNT(landed_at) AS landed_at
    FROM pos_transactions
  ) ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT CAST(c.position AS BIGINT) AS position, c.column_name, c.data_type, CAST(nn.non_null AS BIGINT) AS non_null,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM pos_transactions) AS total_rows
FROM cols c JOIN nn ON c.column_name = nn.column_name
