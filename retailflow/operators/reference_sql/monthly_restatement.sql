-- reads: repaired_transactions
-- Per month, the latest versions delivered before the month ended against the latest of all.
WITH versions AS (
  SELECT DISTINCT r.raw_transaction_id AS id, r.load_id, CAST(l.delivered_at AS TIMESTAMP) AS delivered_at, r.t1 AS total,
         CASE WHEN r.p1 IS NOT NULL AND r.q1 IS NOT NULL AND r.t1 IS NOT NULL
              THEN CAST(date_trunc('month', r.transaction_date) AS DATE) END AS sale_month
  FROM repaired_transactions r JOIN txn_loads l ON r.load_id = l.load_id
  WHERE l.source = 'pos_feed'
), months AS (
  SELECT DISTINCT sale_month AS m FROM versions WHERE sale_month IS NOT NULL
), at_close AS (
  SELECT m, v.*, ROW_NUMBER() OVER (PARTITION BY m, id ORDER BY delivered_at DESC, load_id DESC) AS rn
  FROM months JOIN versions v ON v.delivered_at < m + INTERVAL 1 MONTH
), at_last AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY delivered_at DESC, load_id DESC) AS rn FROM versions
), closing AS (
  SELECT m, id, total AS closing FROM at_close WHERE rn = 1 AND sale_month = m
), latest AS (
  SELECT sale_month AS m, id, total AS latest FROM at_last WHERE rn = 1 AND sale_month IS NOT NULL
), totals AS (
  SELECT m, COALESCE(SUM(closing), 0) AS closing_revenue, COUNT(closing) AS closing_orders,
         COALESCE(SUM(latest), 0) AS current_revenue, COUNT(latest) AS current_orders,
         COUNT(*) FILTER (WHERE closing IS NULL) AS late_orders
  FROM closing FULL JOIN latest USING (m, id) GROUP BY m
)
SELECT CAST(year(m) AS BIGINT) AS year, CAST(month(m) AS BIGINT) AS month_number, closing_revenue, closing_orders,
       current_revenue, current_orders, late_orders,
       (current_revenue - closing_revenue) / NULLIF(closing_revenue, 0) * 100 AS change_pct
FROM totals
