-- reads: repaired_transactions, item_lookup
-- One-row counts of raw missing values, repair eligibility and effect, imputed items and dropped rows.
WITH s AS (
  SELECT r.*, l.item AS lookup_item,
         r.p1 IS NOT NULL AND r.q1 IS NOT NULL AND r.t1 IS NOT NULL AND r.transaction_date IS NOT NULL AS usable
  FROM repaired_transactions r
  LEFT JOIN item_lookup l ON r.category = l.category AND round_even(r.p1 * 100.0, 0) / 100.0 = l.price_key
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows_in,
       CAST(COUNT(*) FILTER (WHERE item_missing) AS BIGINT) AS item_missing,
       CAST(COUNT(*) FILTER (WHERE price_missing) AS BIGINT) AS price_missing,
       CAST(COUNT(*) FILTER (WHERE quantity_missing) AS BIGINT) AS quantity_missing,
       CAST(COUNT(*) FILTER (WHERE total_missing) AS BIGINT) AS total_missing,
       CAST(COUNT(*) FILTER (WHERE discount_missing) AS BIGINT) AS discount_missing,
       CAST(COUNT(*) FILTER (WHERE p0 IS NULL AND t0 IS NOT NULL AND q0 IS NOT NULL AND q0 <> 0) AS BIGINT) AS price_eligible,
       CAST(COUNT(*) FILTER (WHERE p0 IS NULL AND t0 IS NOT NULL AND q0 IS NOT NULL AND q0 <> 0 AND p1 IS NOT NULL) AS BIGINT) AS price_repaired,
       CAST(COUNT(*) FILTER (WHERE q0 IS NULL AND t0 IS NOT NULL AND p1 IS NOT NULL AND p1 <> 0) AS BIGINT) AS quantity_eligible,
       CAST(COUNT(*) FILTER (WHERE q0 IS NULL AND t0 IS NOT NULL AND p1 IS NOT NULL AND p1 <> 0 AND q1 IS NOT NULL) AS BIGINT) AS quantity_repaired,
       CAST(COUNT(*) FILTER (WHERE t0 IS NULL AND p1 IS NOT NULL AND q1 IS NOT NULL) AS BIGINT) AS total_eligible,
       CAST(COUNT(*) FILTER (WHERE t0 IS NULL AND p1 IS NOT NULL AND q1 IS NOT NULL AND t1 IS NOT NULL) AS BIGINT) AS total_repaired,
       CAST(COUNT(*) FILTER (WHERE item IS NULL AND lookup_item IS NOT NULL) AS BIGINT) AS item_imputed,
       CAST(COUNT(*) FILTER (WHERE NOT usable) AS BIGINT) AS rows_dropped,
       CAST(COUNT(*) FILTER (WHERE usable) AS BIGINT) AS rows_out
FROM s
