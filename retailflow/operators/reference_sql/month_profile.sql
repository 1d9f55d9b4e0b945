-- reads: ml_features
-- Mean daily revenue per calendar month over all years, with the best and slowest month.
WITH p AS (
  SELECT month, AVG(daily_revenue) AS mean_revenue, CAST(COUNT(*) AS BIGINT) AS days
  FROM ml_features GROUP BY month
)
SELECT month, strftime(make_date(2000, CAST(month AS INTEGER), 1), '%b') AS month_name, mean_revenue, days,
       ROW_NUMBER() OVER (ORDER BY mean_revenue DESC, month) = 1 AS is_best,
       ROW_NUMBER() OVER (ORDER BY mean_revenue ASC, month) = 1 AS is_slowest
FROM p
