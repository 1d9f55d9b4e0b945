-- reads: split_feature_rows
-- The 18 model features z-scored with training means and population deviations (zero deviation: centred only).
WITH long AS (
  UNPIVOT (
    SELECT date, split,
           CAST(daily_order_count AS DOUBLE) AS daily_order_count, CAST(avg_order_value AS DOUBLE) AS avg_order_value,
           CAST(avg_price_per_unit AS DOUBLE) AS avg_price_per_unit, CAST(unique_customers AS DOUBLE) AS unique_customers,
           CAST(unique_items_sold AS DOUBLE) AS unique_items_sold, CAST(unique_categories_sold AS DOUBLE) AS unique_categories_sold,
           CAST(online_order_ratio AS DOUBLE) AS online_order_ratio, CAST(instore_order_ratio AS DOUBLE) AS instore_order_ratio,
           CAST(discount_yes_ratio AS DOUBLE) AS discount_yes_ratio, CAST(discount_no_ratio AS DOUBLE) AS discount_no_ratio,
           CAST(discount_not_applicable_ratio AS DOUBLE) AS discount_not_applicable_ratio,
           CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day, CAST(day_of_week AS DOUBLE) AS day_of_week,
           CAST(weekend_flag AS DOUBLE) AS weekend_flag, CAST(lag_1 AS DOUBLE) AS lag_1, CAST(lag_7 AS DOUBLE) AS lag_7,
           CAST(rolling_avg_7 AS DOUBLE) AS rolling_avg_7
    FROM split_feature_rows
  ) ON COLUMNS(* EXCLUDE (date, split)) INTO NAME feature VALUE v
), stats AS (
  SELECT feature, AVG(v) AS m, STDDEV_POP(v) AS sd FROM long WHERE split = 'train' GROUP BY feature
)
SELECT l.date, l.split, l.feature,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN l.v - s.m ELSE (l.v - s.m) / s.sd END AS scaled_value
FROM long l JOIN stats s ON l.feature = s.feature
