-- reads: category_daily_features
-- Per category series: mean daily revenue per calendar month, with its best and slowest month.
WITH p AS (
  SELECT category, month, AVG(daily_revenue) AS mean_revenue, CAST(COUNT(*) AS BIGINT) AS days
  FROM category_daily_features GROUP BY category, month
)
SELECT category, month, strftime(make_date(2000, CAST(month AS INTEGER), 1), '%b') AS month_name, mean_revenue, days,
       ROW_NUMBER() OVER (PARTITION BY category ORDER BY mean_revenue DESC, month) = 1 AS is_best,
       ROW_NUMBER() OVER (PARTITION BY category ORDER BY mean_revenue ASC, month) = 1 AS is_slowest
FROM p
