-- reads: silver_transactions
-- Recency, frequency and spend of every named customer, each with 1 + floor(5 x share of worse customers).
WITH customers AS (
  SELECT customer_id, MAX(CAST(transaction_date AS DATE)) AS last_day, COUNT(DISTINCT transaction_id) AS total_orders,
         round_even(SUM(total_spent) * 100.0, 0) / 100.0 AS total_revenue
  FROM silver_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
), measured AS (
  SELECT customer_id, date_diff('day', last_day, MAX(last_day) OVER ()) AS recency_days, total_orders, total_revenue, COUNT(*) OVER () AS n
  FROM customers
)
SELECT customer_id, recency_days, total_orders, total_revenue,
       1 + 5 * (RANK() OVER (ORDER BY recency_days DESC) - 1) // n AS recency_score,
       1 + 5 * (RANK() OVER (ORDER BY total_orders) - 1) // n AS frequency_score,
       1 + 5 * (RANK() OVER (ORDER BY total_revenue) - 1) // n AS monetary_score
FROM measured
