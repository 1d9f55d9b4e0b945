-- reads: ml_features
-- Equal-width bins of daily revenue (30) and of lag_1 and lag_7 (25 each), all bins listed.
WITH v AS (
  SELECT 'daily_revenue' AS column_name, CAST(daily_revenue AS DOUBLE) AS x, 30 AS bins FROM ml_features
  UNION ALL SELECT 'lag_1' AS column_name, CAST(lag_1 AS DOUBLE) AS x, 25 AS bins FROM ml_features
  UNION ALL SELECT 'lag_7' AS column_name, CAST(lag_7 AS DOUBLE) AS x, 25 AS bins FROM ml_features
), present AS (
  SELECT * FROM v WHERE x IS NOT NULL
), b AS (
  SELECT column_name, MIN(x) AS lo, (MAX(x) - MIN(x)) / ANY_VALUE(bins) AS w, ANY_VALUE(bins) AS bins
  FROM present GROUP BY column_name
), grid AS (
  SELECT b.column_name, CAST(g.bin AS BIGINT) AS bin, b.lo, b.w FROM b, range(1, 31) g(bin) WHERE g.bin <= b.bins
), placed AS (
  SELECT p.column_name,
         CASE WHEN b.w = 0 THEN 1
              ELSE (SELECT MAX(grid.bin) FROM grid
                    WHERE grid.column_name = p.column_name AND p.x >= grid.lo + (grid.bin - 1) * grid.w) END AS bin
  FROM present p JOIN b ON p.column_name = b.column_name
)
SELECT grid.column_name, grid.bin, grid.lo + (grid.bin - 1) * grid.w AS lower_bound,
       grid.lo + grid.bin * grid.w AS upper_bound, CAST(COUNT(placed.bin) AS BIGINT) AS days
FROM grid LEFT JOIN placed ON placed.column_name = grid.column_name AND placed.bin = grid.bin
GROUP BY grid.column_name, grid.bin, grid.lo, grid.w
