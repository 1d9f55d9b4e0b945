-- reads: ml_features
-- Weekend against weekday mean daily revenue.
WITH m AS (
  SELECT AVG(daily_revenue) FILTER (WHERE weekend_flag = 0) AS weekday_mean,
         AVG(daily_revenue) FILTER (WHERE weekend_flag = 1) AS weekend_mean
  FROM ml_features
)
SELECT weekday_mean, weekend_mean, weekend_mean - weekday_mean AS difference,
       (weekend_mean - weekday_mean) / NULLIF(weekday_mean, 0) * 100 AS pct_difference,
       CASE WHEN weekend_mean - weekday_mean IS NULL THEN NULL
            WHEN weekend_mean - weekday_mean > 0 THEN 'higher' ELSE 'lower' END AS direction
FROM m
