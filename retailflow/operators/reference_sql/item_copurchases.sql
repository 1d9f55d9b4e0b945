-- reads: silver_transactions
-- Pairs of items bought by the same customers, each customer counting once for an item.
WITH bought AS (
  SELECT DISTINCT customer_id, item FROM silver_transactions WHERE customer_id IS NOT NULL AND item IS NOT NULL
), buyers AS (
  SELECT item, COUNT(*) AS customers FROM bought GROUP BY item
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND encode(a.item) < encode(b.item)
  GROUP BY 1, 2
)
SELECT item_a, item_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       customers_both / a.customers AS confidence_a_to_b, customers_both / b.customers AS confidence_b_to_a,
       customers_both * (SELECT COUNT(DISTINCT customer_id) FROM bought) / (a.customers * b.customers) AS lift
FROM pairs JOIN buyers a ON a.item = item_a JOIN buyers b ON b.item = item_b
