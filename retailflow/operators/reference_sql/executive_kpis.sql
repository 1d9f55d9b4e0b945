-- reads: silver_transactions
-- Headline totals over all silver rows.
SELECT SUM(total_spent) AS total_revenue,
       CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS total_transactions,
       AVG(total_spent) AS avg_order_value,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM silver_transactions
