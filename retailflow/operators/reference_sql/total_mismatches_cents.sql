-- reads: silver_transactions
-- Rows whose total and price x quantity differ once each is rounded half away from zero to cents.
SELECT CAST(COUNT(*) AS BIGINT) AS checked_rows,
       CAST(COUNT(*) FILTER (WHERE ROUND(CAST(price_per_unit * quantity AS DECIMAL(38,10)), 2)
                                   <> ROUND(CAST(total_spent AS DECIMAL(38,10)), 2)) AS BIGINT) AS mismatched_rows
FROM silver_transactions
