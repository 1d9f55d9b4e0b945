-- reads: ml_features
-- Feature rows whose date occurs more than once.
SELECT date, daily_revenue, occurrences FROM (
  SELECT date, daily_revenue, CAST(COUNT(*) OVER (PARTITION BY date) AS BIGINT) AS occurrences FROM ml_features
) WHERE occurrences > 1
