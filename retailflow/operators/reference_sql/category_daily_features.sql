-- reads: silver_transactions
-- The daily feature table per category series (a null category is one series).
WITH d AS (
  SELECT category, CAST(transaction_date AS DATE) AS date,
         SUM(total_spent) AS daily_revenue,
         CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS daily_order_count,
         CAST(SUM(quantity) AS BIGINT) AS daily_quantity_sold,
         AVG(total_spent) AS avg_order_value,
         AVG(price_per_unit) AS avg_price_per_unit,
         CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         CAST(COUNT(DISTINCT item) AS BIGINT) AS unique_items_sold,
         CAST(COUNT(DISTINCT category) AS BIGINT) AS unique_categories_sold,
         COUNT(*) FILTER (WHERE location = 'Online') / COUNT(*) AS online_order_ratio,
         COUNT(*) FILTER (WHERE location = 'In-store') / COUNT(*) AS instore_order_ratio,
         COUNT(*) FILTER (WHERE discount_applied = 'Yes') / COUNT(*) AS discount_yes_ratio,
         COUNT(*) FILTER (WHERE discount_applied = 'No') / COUNT(*) AS discount_no_ratio,
         COUNT(*) FILTER (WHERE discount_applied = 'Not Applicable') / COUNT(*) AS discount_not_applicable_ratio
  FROM silver_transactions GROUP BY 1, 2
)
SELECT *,
       CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day, CAST(dayofweek(date) AS BIGINT) AS day_of_week,
       CAST(CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS BIGINT) AS weekend_flag,
       LAG(daily_revenue, 1) OVER (PARTITION BY category ORDER BY date) AS lag_1,
       LAG(daily_revenue, 7) OVER (PARTITION BY category ORDER BY date) AS lag_7,
       CAST(ROUND(CAST(AVG(daily_revenue) OVER (PARTITION BY category ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,10)), 2) AS DOUBLE) AS rolling_avg_7
FROM d
