-- reads: silver_transactions
-- Rows whose total disagrees with price x quantity beyond 1e-8 + 1e-5 x |total|.
SELECT CAST(COUNT(*) FILTER (WHERE price_per_unit IS NOT NULL AND quantity IS NOT NULL AND total_spent IS NOT NULL) AS BIGINT) AS checked_rows,
       CAST(COUNT(*) FILTER (WHERE price_per_unit IS NOT NULL AND quantity IS NOT NULL AND total_spent IS NOT NULL
                             AND abs(price_per_unit * quantity - total_spent) > 1e-8 + 1e-5 * abs(total_spent)) AS BIGINT) AS mismatched_rows
FROM silver_transactions
