-- reads: ml_features
-- Pairwise-complete Pearson correlations of ten feature columns, all ordered pairs.
WITH v AS (
  SELECT ROW_NUMBER() OVER () AS rid,
         CAST(daily_revenue AS DOUBLE) AS daily_revenue, CAST(daily_quantity_sold AS DOUBLE) AS daily_quantity_sold,
         CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day,
         CAST(day_of_week AS DOUBLE) AS day_of_week, CAST(weekend_flag AS DOUBLE) AS weekend_flag,
         CAST(lag_1 AS DOUBLE) AS lag_1, CAST(lag_7 AS DOUBLE) AS lag_7, CAST(rolling_avg_7 AS DOUBLE) AS rolling_avg_7
  FROM ml_features
), long AS (
  UNPIVOT v ON daily_revenue, daily_quantity_sold, year, month, day, day_of_week, weekend_flag, lag_1, lag_7, rolling_avg_7
  INTO NAME col VALUE x
), pairs AS (
  SELECT a.col AS column_a, b.col AS column_b, a.x AS xa, b.x AS xb FROM long a JOIN long b ON a.rid = b.rid
)
SELECT column_a, column_b,
       CASE WHEN COUNT(*) >= 2 AND regr_sxx(xb, xa) > 0 AND regr_syy(xb, xa) > 0
            THEN regr_sxy(xb, xa) / sqrt(regr_sxx(xb, xa) * regr_syy(xb, xa)) END AS correlation
FROM pairs GROUP BY column_a, column_b
