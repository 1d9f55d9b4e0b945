-- reads: ml_features
-- Box-plot figures of daily revenue overall and by weekend flag.
WITH g AS (
  SELECT 'all' AS group_name, daily_revenue AS x FROM ml_features
  UNION ALL
  SELECT CASE WHEN weekend_flag = 1 THEN 'weekend' ELSE 'weekday' END AS group_name, daily_revenue AS x FROM ml_features
), q AS (
  SELECT group_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM g GROUP BY group_name
), b AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT b.group_name, b.q1, b.median, b.q3,
       MIN(g.x) FILTER (WHERE g.x >= b.lo) AS lower_whisker,
       MAX(g.x) FILTER (WHERE g.x <= b.hi) AS upper_whisker,
       CAST(COUNT(*) FILTER (WHERE g.x < b.lo OR g.x > b.hi) AS BIGINT) AS outliers
FROM g JOIN b ON g.group_name = b.group_name
GROUP BY b.group_name, b.q1, b.median, b.q3
