-- Declared against arrived rows per delivery, and whether an earlier delivery sent the same file.
WITH pos AS (
  SELECT load_id, COUNT(*) AS n FROM pos_transactions GROUP BY load_id
), csv AS (
  SELECT file_name, COUNT(*) AS n FROM pos_csv_lines
  WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''
  GROUP BY file_name
), arrived AS (
  SELECT l.*, CAST(COALESCE(CASE WHEN l.source = 'pos_feed' THEN pos.n WHEN l.source = 'franchise_csv' THEN csv.n END, 0) AS BIGINT) AS arrived_rows
  FROM txn_loads l LEFT JOIN pos ON pos.load_id = l.load_id LEFT JOIN csv ON csv.file_name = l.file_name
)
SELECT a.load_id, a.file_name, a.source, CAST(a.declared_rows AS BIGINT) AS declared_rows, a.arrived_rows,
       CASE WHEN a.declared_rows IS NULL THEN 'no_manifest' WHEN a.declared_rows = a.arrived_rows THEN 'ok' ELSE 'mismatch' END AS status,
       EXISTS (SELECT 1 FROM txn_loads o WHERE o.file_name = a.file_name
               AND (o.delivered_at < a.delivered_at OR (o.delivered_at = a.delivered_at AND o.load_id < a.load_id))) AS resent
FROM arrived a
