-- reads: ml_features
-- The 30 calendar days after the last feature date, with their calendar features.
WITH l AS (
  SELECT MAX(date) AS last_date FROM ml_features
), days AS (
  SELECT CAST(r.step AS BIGINT) AS step, CAST(l.last_date + CAST(r.step AS INTEGER) AS DATE) AS date
  FROM l, range(1, 31) r(step)
)
SELECT step, date, CAST(month(date) AS BIGINT) AS month, CAST(day(date) AS BIGINT) AS day,
       CAST(dayofweek(date) AS BIGINT) AS day_of_week,
       CAST(CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS BIGINT) AS weekend_flag
FROM days
