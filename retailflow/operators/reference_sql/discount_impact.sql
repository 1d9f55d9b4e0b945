-- reads: silver_transactions
-- Mean order value with and without a discount, usage and unknown rates.
WITH a AS (
  SELECT AVG(total_spent) FILTER (WHERE discount_applied = 'Yes') AS aov_with_discount,
         AVG(total_spent) FILTER (WHERE discount_applied = 'No') AS aov_without_discount,
         COUNT(*) FILTER (WHERE discount_applied = 'Yes') AS yes_rows,
         COUNT(*) FILTER (WHERE discount_applied = 'No') AS no_rows,
         COUNT(*) FILTER (WHERE discount_applied = 'Not Applicable') AS na_rows,
         COUNT(*) AS all_rows
  FROM silver_transactions
)
SELECT aov_with_discount, aov_without_discount,
       (aov_with_discount - aov_without_discount) / NULLIF(aov_without_discount, 0) * 100 AS aov_lift_pct,
       yes_rows / NULLIF(yes_rows + no_rows, 0) AS discount_usage_rate,
       na_rows / NULLIF(all_rows, 0) AS unknown_rate
FROM a
