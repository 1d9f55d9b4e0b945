-- reads: category_daily_features
-- Days, mean, interpolated median, extremes and sample deviation of daily revenue per category series.
SELECT category, CAST(COUNT(*) AS BIGINT) AS days, AVG(daily_revenue) AS mean,
       quantile_cont(daily_revenue, 0.5) AS median, MIN(daily_revenue) AS min,
       MAX(daily_revenue) AS max, STDDEV_SAMP(daily_revenue) AS stddev
FROM category_daily_features GROUP BY category
