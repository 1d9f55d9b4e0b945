-- reads: ml_features
-- Days strictly outside the 1.5 x IQR fences of daily revenue, with the fences.
WITH q AS (
  SELECT quantile_cont(daily_revenue, 0.25) AS q1, quantile_cont(daily_revenue, 0.75) AS q3 FROM ml_features
), b AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q
)
SELECT f.date, f.daily_revenue, b.lower_bound, b.upper_bound
FROM ml_features f, b
WHERE f.daily_revenue < b.lower_bound OR f.daily_revenue > b.upper_bound
