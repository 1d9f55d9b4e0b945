-- reads: silver_transactions
-- Monthly trends per category series, with the category's previous present month and growth.
WITH m AS (
  SELECT category, date_trunc('month', transaction_date) AS m,
         SUM(total_spent) AS revenue,
         CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS order_count,
         CAST(SUM(quantity) AS BIGINT) AS quantity_sold,
         CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM silver_transactions GROUP BY 1, 2
), p AS (
  SELECT *, LAG(revenue) OVER (PARTITION BY category ORDER BY m) AS prev_month_revenue FROM m
)
SELECT category, CAST(year(m) AS BIGINT) AS year, CAST(month(m) AS BIGINT) AS month_number,
       strftime(m, '%b') AS month_name, revenue, order_count, quantity_sold, unique_customers,
       prev_month_revenue,
       CAST(ROUND(CAST((revenue - prev_month_revenue) / NULLIF(prev_month_revenue, 0) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS growth_pct
FROM p
