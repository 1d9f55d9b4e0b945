-- reads: daily_sales_summary, product_performance, monthly_trends, payment_analysis, category_analysis, location_analysis, discount_analysis, customer_analysis, ml_features
-- Row count of each of the nine gold marts.
SELECT 'daily_sales_summary' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM daily_sales_summary
UNION ALL SELECT 'product_performance' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM product_performance
UNION ALL SELECT 'monthly_trends' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM monthly_trends
UNION ALL SELECT 'payment_analysis' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM payment_analysis
UNION ALL SELECT 'category_analysis' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM category_analysis
UNION ALL SELECT 'location_analysis' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM location_analysis
UNION ALL SELECT 'discount_analysis' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM discount_analysis
UNION ALL SELECT 'customer_analysis' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM customer_analysis
UNION ALL SELECT 'ml_features' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ml_features
