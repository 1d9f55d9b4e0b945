-- reads: silver_transactions
-- The newest run of each series with the 10th and 90th percentile of earlier runs' errors as many days ahead.
WITH f AS (
  SELECT DISTINCT *, date_diff('day', CAST(prediction_created_at[1:10] AS DATE), transaction_date) AS lead_days FROM forecast_history
), runs AS (
  SELECT *, prediction_created_at = MAX(prediction_created_at) OVER (PARTITION BY series) AS newest FROM f
), revenue AS (
  SELECT NULL AS category, CAST(transaction_date AS DATE) AS d, SUM(total_spent) AS actual FROM silver_transactions GROUP BY 2
  UNION ALL
  SELECT category, CAST(transaction_date AS DATE), SUM(total_spent) FROM silver_transactions WHERE category IS NOT NULL GROUP BY 1, 2
), errors AS (
  SELECT series, lead_days, COUNT(*) AS n, quantile_cont(actual - predicted_daily_revenue, 0.1) AS low,
         quantile_cont(actual - predicted_daily_revenue, 0.9) AS high
  FROM runs JOIN revenue ON series IS NOT DISTINCT FROM category AND transaction_date = d
  WHERE NOT newest GROUP BY 1, 2
)
SELECT r.series, r.transaction_date, r.lead_days, r.predicted_daily_revenue, COALESCE(n, 0) AS errors_used,
       r.predicted_daily_revenue + low AS low_revenue, r.predicted_daily_revenue + high AS high_revenue
FROM runs r LEFT JOIN errors e ON r.series IS NOT DISTINCT FROM e.series AND r.lead_days = e.lead_days
WHERE r.newest
