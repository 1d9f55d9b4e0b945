-- reads: ml_features
-- Mean daily revenue per day of the week (Sunday 0).
SELECT day_of_week,
       CASE day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
                        WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_name,
       AVG(daily_revenue) AS mean_revenue, CAST(COUNT(*) AS BIGINT) AS days
FROM ml_features GROUP BY day_of_week
