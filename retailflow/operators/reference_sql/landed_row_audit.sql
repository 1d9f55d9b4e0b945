-- reads: silver_incremental_upsert
-- over: landed_rows=latest_delivered_versions
-- Each distinct landed transaction of a delivery by what became of it, and the revenue that is live.
WITH landed AS (
  SELECT p.load_id, transaction_id, COUNT(*) AS copies, ANY_VALUE(delivered_at) AS delivered_at
  FROM pos_transactions p LEFT JOIN txn_loads l ON p.load_id = l.load_id AND l.source = 'pos_feed' GROUP BY 1, 2
), placed AS (
  SELECT *, LEAD(load_id) OVER (PARTITION BY transaction_id ORDER BY delivered_at NULLS FIRST, load_id) AS later FROM landed
), live AS (
  SELECT load_id, COUNT(*) AS live_rows, SUM(total_spent) AS live_revenue FROM silver_incremental_upsert GROUP BY 1
), counted AS (
  SELECT load_id, CAST(SUM(copies) AS BIGINT) AS landed_rows, CAST(SUM(copies - 1) AS BIGINT) AS repeated_rows,
         COUNT(*) FILTER (delivered_at IS NULL) AS unapplied_rows,
         COUNT(*) FILTER (delivered_at IS NOT NULL AND later IS NOT NULL) AS superseded_rows,
         COUNT(*) FILTER (delivered_at IS NOT NULL AND later IS NULL) AS latest_rows
  FROM placed GROUP BY 1
)
SELECT load_id, landed_rows, repeated_rows, unapplied_rows, superseded_rows, latest_rows - COALESCE(live_rows, 0) AS rejected_rows,
       COALESCE(live_rows, 0) AS live_rows, COALESCE(live_revenue, 0) AS live_revenue
FROM counted LEFT JOIN live USING (load_id)
