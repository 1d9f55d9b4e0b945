-- reads: customer_analysis
-- The ten highest-spending customers (ties by customer id).
SELECT rank, customer_id, total_revenue, total_orders FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, customer_id) AS BIGINT) AS rank,
         customer_id, total_revenue, total_orders
  FROM customer_analysis WHERE customer_id IS NOT NULL
) WHERE rank <= 10
