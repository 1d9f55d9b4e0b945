-- reads: ml_features
-- Complete feature rows split by date: the first floor(0.8 n) train, the rest test.
WITH c AS (
  SELECT * FROM ml_features WHERE COLUMNS(*) IS NOT NULL
), n AS (
  SELECT COUNT(*) AS n FROM c
)
SELECT date, CASE WHEN ROW_NUMBER() OVER (ORDER BY date) <= floor(n.n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM c, n
