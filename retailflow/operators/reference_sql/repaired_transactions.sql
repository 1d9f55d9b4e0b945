-- reads: landed_rows
-- Every pos_transactions row after parsing and the three measure repairs, before
-- any row is dropped: the cleaned text, the parsed measures (p0, q0, t0), the
-- repaired ones (p1, q1, t1), the parsed date and the raw missing-value flags.
WITH tokens AS (
  SELECT *,
    CASE WHEN transaction_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transaction_id END AS t_id,
    CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS t_cust,
    CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS t_cat,
    CASE WHEN item IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE item END AS t_item,
    CASE WHEN price_per_unit IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE price_per_unit END AS t_price,
    CASE WHEN quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE quantity END AS t_qty,
    CASE WHEN total_spent IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE total_spent END AS t_total,
    CASE WHEN payment_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_method END AS t_pay,
    CASE WHEN location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE location END AS t_loc,
    CASE WHEN transaction_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transaction_date END AS t_date
  FROM landed_rows
),
parsed AS (
  SELECT
    regexp_replace(t_id, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS transaction_id,
    regexp_replace(t_cust, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS customer_id,
    regexp_replace(t_cat, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS category,
    regexp_replace(t_item, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS item,
    CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_price AS DOUBLE)) THEN TRY_CAST(t_price AS DOUBLE) END AS p0,
    CASE WHEN regexp_full_match(t_qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_qty AS DOUBLE)) THEN TRY_CAST(t_qty AS DOUBLE) END AS q0,
    CASE WHEN regexp_full_match(t_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_total AS DOUBLE)) THEN TRY_CAST(t_total AS DOUBLE) END AS t0,
    regexp_replace(t_pay, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS payment_method,
    regexp_replace(t_loc, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS location,
    COALESCE(
      CAST(try_strptime(t_date, '%Y-%m-%d') AS TIMESTAMP),
      CAST(try_strptime(t_date, '%d/%m/%Y') AS TIMESTAMP),
      CAST(try_strptime(t_date, '%d-%m-%Y') AS TIMESTAMP),
      CAST(try_strptime(t_date, '%m/%d/%Y') AS TIMESTAMP),
      CAST(try_strptime(t_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
    ) AS transaction_date,
    CASE WHEN discount_applied IN ('True', 'TRUE', 'true') THEN 'Yes'
         WHEN discount_applied IN ('False', 'FALSE', 'false') THEN 'No'
         ELSE 'Not Applicable' END AS discount_applied,
    transaction_date AS raw_transaction_date, discount_applied AS raw_discount_applied,
    transaction_id AS raw_transaction_id, price_per_unit AS raw_price_per_unit,
    quantity AS raw_quantity, total_spent AS raw_total_spent,
    t_item, t_price, t_qty, t_total, load_id, landed_at, source
  FROM tokens
),
price_fixed AS (
  SELECT *,
    CASE WHEN p0 IS NULL AND t0 IS NOT NULL AND q0 IS NOT NULL AND q0 <> 0
         THEN round_even((t0 / q0) * 100.0, 0) / 100.0 ELSE p0 END AS p1
  FROM parsed
),
qty_fixed AS (
  SELECT *,
    CASE WHEN q0 IS NULL AND t0 IS NOT NULL AND p1 IS NOT NULL AND p1 <> 0
              AND (CASE WHEN fmod(t0 / p1, 1.0) < 0 THEN fmod(fmod(t0 / p1, 1.0) + 1.0, 1.0) ELSE fmod(t0 / p1, 1.0) END) <= 1e-8
         THEN t0 / p1 ELSE q0 END AS q1
  FROM price_fixed
),
repaired AS (
  SELECT *,
    CASE WHEN t0 IS NULL AND p1 IS NOT NULL AND q1 IS NOT NULL
         THEN round_even((p1 * q1) * 100.0, 0) / 100.0 ELSE t0 END AS t1
  FROM qty_fixed
)
SELECT transaction_id, customer_id, category, item, p0, q0, t0, p1, q1, t1,
       payment_method, location, transaction_date, discount_applied,
       raw_transaction_date, raw_discount_applied, load_id, landed_at, source,
       raw_transaction_id, raw_price_per_unit, raw_quantity, raw_total_spent,
       t_item IS NULL AS item_missing, t_price IS NULL AS price_missing,
       t_qty IS NULL AS quantity_missing, t_total IS NULL AS total_missing,
       raw_discount_applied IS NULL OR raw_discount_applied IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS discount_missing
FROM repaired
