-- reads: product_performance
-- The ten best items by revenue and by units (ties: item, then category).
WITH long AS (
  SELECT 'revenue' AS measure, item, category, CAST(total_revenue AS DOUBLE) AS value
  FROM product_performance WHERE item IS NOT NULL
  UNION ALL
  SELECT 'quantity' AS measure, item, category, CAST(total_quantity_sold AS DOUBLE) AS value
  FROM product_performance WHERE item IS NOT NULL
), ranked AS (
  SELECT measure, item, category, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY measure ORDER BY value DESC, item, category NULLS FIRST) AS BIGINT) AS rank
  FROM long
)
SELECT measure, rank, item, category, value FROM ranked WHERE rank <= 10
