-- reads: split_feature_rows
-- Means over all complete cases of the eleven features unknown in the future.
UNPIVOT (
  SELECT AVG(daily_order_count) AS daily_order_count, AVG(avg_order_value) AS avg_order_value,
         AVG(avg_price_per_unit) AS avg_price_per_unit, AVG(unique_customers) AS unique_customers,
         AVG(unique_items_sold) AS unique_items_sold, AVG(unique_categories_sold) AS unique_categories_sold,
         AVG(online_order_ratio) AS online_order_ratio, AVG(instore_order_ratio) AS instore_order_ratio,
         AVG(discount_yes_ratio) AS discount_yes_ratio, AVG(discount_no_ratio) AS discount_no_ratio,
         AVG(discount_not_applicable_ratio) AS discount_not_applicable_ratio
  FROM split_feature_rows
) ON COLUMNS(*) INTO NAME feature VALUE mean_value
