-- reads: customer_analysis
-- Customers per number of distinct orders placed.
SELECT total_orders, CAST(COUNT(*) AS BIGINT) AS customers
FROM customer_analysis WHERE customer_id IS NOT NULL
GROUP BY total_orders
