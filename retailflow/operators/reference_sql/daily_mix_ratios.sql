-- reads: silver_transactions
-- Each day's share of rows by channel and discount label over the silver rows.
SELECT CAST(transaction_date AS DATE) AS date,
       COUNT(*) FILTER (WHERE location = 'Online') / COUNT(*) AS online_order_ratio,
       COUNT(*) FILTER (WHERE location = 'In-store') / COUNT(*) AS instore_order_ratio,
       COUNT(*) FILTER (WHERE discount_applied = 'Yes') / COUNT(*) AS discount_yes_ratio,
       COUNT(*) FILTER (WHERE discount_applied = 'No') / COUNT(*) AS discount_no_ratio,
       COUNT(*) FILTER (WHERE discount_applied = 'Not Applicable') / COUNT(*) AS discount_not_applicable_ratio
FROM silver_transactions GROUP BY 1
