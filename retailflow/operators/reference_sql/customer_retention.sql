-- reads: silver_transactions
-- Customers by month of first purchase: who came back how many months later, and their revenue.
WITH sales AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, total_spent
  FROM silver_transactions WHERE customer_id IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(sale_month) AS cohort_month FROM sales GROUP BY 1
), sizes AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sale_month) AS BIGINT) AS months_since, cohort_size,
       COUNT(DISTINCT customer_id) AS active_customers,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) / cohort_size AS retention, SUM(total_spent) AS revenue
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, sale_month, cohort_size
