-- reads: customer_analysis
-- Customers per equal-width band of total spend: band b holds lo + (b-1)w <= x < lo + bw,
-- the top band also holds the maximum; all ten bands are listed.
WITH c AS (
  SELECT total_revenue AS x FROM customer_analysis WHERE customer_id IS NOT NULL
), b AS (
  SELECT MIN(x) AS lo, (MAX(x) - MIN(x)) / 10 AS w FROM c
), grid AS (
  SELECT CAST(g.band AS BIGINT) AS band, b.lo, b.w FROM b, range(1, 11) g(band) WHERE b.lo IS NOT NULL
), placed AS (
  SELECT CASE WHEN b.w = 0 THEN 1
              ELSE (SELECT MAX(grid.band) FROM grid WHERE c.x >= grid.lo + (grid.band - 1) * grid.w) END AS band
  FROM c, b
)
SELECT grid.band, grid.lo + (grid.band - 1) * grid.w AS lower_bound, grid.lo + grid.band * grid.w AS upper_bound,
       CAST(COUNT(placed.band) AS BIGINT) AS customers
FROM grid LEFT JOIN placed ON placed.band = grid.band
GROUP BY grid.band, grid.lo, grid.w
