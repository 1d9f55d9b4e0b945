-- reads: split_feature_rows
-- Yesterday's revenue (lag_1) as the forecast, scored on the test days.
WITH t AS (
  SELECT daily_revenue AS actual, lag_1 - daily_revenue AS e FROM split_feature_rows WHERE split = 'test'
), m AS (
  SELECT AVG(actual) AS mean_actual FROM t
)
SELECT CAST(COUNT(*) AS BIGINT) AS test_rows, AVG(abs(e)) AS mae, sqrt(AVG(e * e)) AS rmse,
       CASE WHEN SUM((actual - m.mean_actual) * (actual - m.mean_actual)) > 0
            THEN 1 - SUM(e * e) / SUM((actual - m.mean_actual) * (actual - m.mean_actual)) END AS r2
FROM t, m
