-- Frequency of each raw value (null included) of four low-cardinality text columns.
SELECT 'category' AS column_name, category AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_transactions GROUP BY category
UNION ALL
SELECT 'payment_method' AS column_name, payment_method AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_transactions GROUP BY payment_method
UNION ALL
SELECT 'location' AS column_name, location AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_transactions GROUP BY location
UNION ALL
SELECT 'discount_applied' AS column_name, discount_applied AS value, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_transactions GROUP BY discount_applied
