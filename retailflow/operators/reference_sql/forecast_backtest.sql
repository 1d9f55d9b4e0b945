-- reads: silver_transactions
-- Error of every published run against actual revenue (all sales for a null series, else the category's).
WITH f AS (
  SELECT DISTINCT * FROM forecast_history
), total AS (
  SELECT CAST(transaction_date AS DATE) AS d, SUM(total_spent) AS actual FROM silver_transactions GROUP BY 1
), per_category AS (
  SELECT category, CAST(transaction_date AS DATE) AS d, SUM(total_spent) AS actual
  FROM silver_transactions WHERE category IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT f.*, t.actual FROM f JOIN total t ON f.series IS NULL AND t.d = f.transaction_date
  UNION ALL
  SELECT f.*, c.actual FROM f JOIN per_category c ON f.series = c.category AND c.d = f.transaction_date
)
SELECT prediction_created_at, series, model_used, CAST(COUNT(*) AS BIGINT) AS days_compared,
       AVG(abs(predicted_daily_revenue - actual)) AS mae,
       sqrt(AVG((predicted_daily_revenue - actual) * (predicted_daily_revenue - actual))) AS rmse,
       AVG(predicted_daily_revenue - actual) AS bias
FROM j GROUP BY prediction_created_at, series, model_used
