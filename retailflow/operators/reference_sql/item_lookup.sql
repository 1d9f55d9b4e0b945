-- reads: repaired_transactions
-- Item names keyed by (category, price to the cent): per (category, exact price) the
-- item of the smallest transaction id; among exact prices sharing a cent key, the one
-- whose smallest transaction id is largest.
WITH first_per_price AS (
  SELECT category, p1, transaction_id AS first_id, item,
         ROW_NUMBER() OVER (PARTITION BY category, p1 ORDER BY transaction_id, item) AS rn
  FROM repaired_transactions
  WHERE category IS NOT NULL AND p1 IS NOT NULL AND item IS NOT NULL
)
SELECT category, price_key, item FROM (
  SELECT category, round_even(p1 * 100.0, 0) / 100.0 AS price_key, item,
         ROW_NUMBER() OVER (PARTITION BY category, round_even(p1 * 100.0, 0) / 100.0
                            ORDER BY first_id DESC, item DESC) AS rk
  FROM first_per_price WHERE rn = 1
) WHERE rk = 1
