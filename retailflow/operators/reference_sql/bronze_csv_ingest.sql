-- Franchise CSV data lines as text: byte-order mark and trailing carriage return removed, header
-- (line 1) and empty lines skipped, fields split on commas outside quotes, quotes removed with
-- doubled inner quotes made single, null tokens made null; lines without exactly 11 fields left out.
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM pos_csv_lines
), split AS (
  SELECT file_name, line_no, regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM lines WHERE line_no <> 1 AND text <> ''
), fields AS (
  SELECT file_name, line_no,
         list_transform(fields, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                          THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS f
  FROM split WHERE len(fields) = 11
), tokens AS (
  SELECT file_name, line_no,
         list_transform(f, lambda v: CASE WHEN v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE v END) AS f
  FROM fields
)
SELECT f[1] AS transaction_id, f[2] AS customer_id, f[3] AS category, f[4] AS item, f[5] AS price_per_unit,
       f[6] AS quantity, f[7] AS total_spent, f[8] AS payment_method, f[9] AS location,
       f[10] AS transaction_date, f[11] AS discount_applied, file_name AS source_file, CAST(line_no AS BIGINT) AS line_no
FROM tokens
