-- Per (series, day) the most recently published forecast; ties: largest prediction.
WITH d AS (
  SELECT DISTINCT * FROM forecast_history
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series, transaction_date
                               ORDER BY prediction_created_at DESC, predicted_daily_revenue DESC, model_used DESC) AS rn
  FROM d
)
SELECT series, transaction_date, predicted_daily_revenue, model_used, prediction_created_at FROM r WHERE rn = 1
