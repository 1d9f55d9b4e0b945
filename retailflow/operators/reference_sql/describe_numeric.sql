-- reads: silver_transactions
-- Count, mean, sample deviation, extremes and interpolated quartiles of the three measures.
WITH long AS (
  SELECT 'price_per_unit' AS column_name, CAST(price_per_unit AS DOUBLE) AS x FROM silver_transactions
  UNION ALL SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM silver_transactions
  UNION ALL SELECT 'total_spent' AS column_name, CAST(total_spent AS DOUBLE) AS x FROM silver_transactions
)
SELECT column_name, CAST(COUNT(x) AS BIGINT) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS stddev, MIN(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, MAX(x) AS max
FROM long GROUP BY column_name
