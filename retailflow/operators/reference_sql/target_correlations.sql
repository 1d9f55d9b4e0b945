-- reads: feature_correlations
-- Correlations with daily revenue, strongest absolute value first.
SELECT column_b AS feature, correlation,
       CAST(ROW_NUMBER() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_b) AS BIGINT) AS rank
FROM feature_correlations
WHERE column_a = 'daily_revenue' AND column_b <> 'daily_revenue'
