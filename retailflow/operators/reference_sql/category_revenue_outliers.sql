-- reads: category_daily_features
-- Days strictly outside the 1.5 x IQR fences of their own category's daily revenue.
WITH q AS (
  SELECT category, quantile_cont(daily_revenue, 0.25) AS q1, quantile_cont(daily_revenue, 0.75) AS q3
  FROM category_daily_features GROUP BY category
), b AS (
  SELECT category, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q
)
SELECT f.category, f.date, f.daily_revenue, b.lower_bound, b.upper_bound
FROM category_daily_features f JOIN b ON f.category IS NOT DISTINCT FROM b.category
WHERE f.daily_revenue < b.lower_bound OR f.daily_revenue > b.upper_bound
