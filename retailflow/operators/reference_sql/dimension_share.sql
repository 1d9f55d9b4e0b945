-- reads: payment_analysis, location_analysis, category_analysis
-- Each dimension value's share of revenue and of distinct orders.
WITH long AS (
  SELECT 'payment_method' AS dimension, payment_method AS value, total_revenue AS rev, CAST(total_transactions AS DOUBLE) AS ord FROM payment_analysis
  UNION ALL
  SELECT 'location' AS dimension, location AS value, total_revenue AS rev, CAST(total_orders AS DOUBLE) AS ord FROM location_analysis
  UNION ALL
  SELECT 'category' AS dimension, category AS value, total_revenue AS rev, CAST(total_orders AS DOUBLE) AS ord FROM category_analysis
)
SELECT dimension, value,
       rev / NULLIF(SUM(rev) OVER (PARTITION BY dimension), 0) AS revenue_share,
       ord / NULLIF(SUM(ord) OVER (PARTITION BY dimension), 0) AS order_share
FROM long
