"""Repairing raw transaction rows into the silver table.

The chain, in order: flag raw missing values, null the standard null tokens,
strip text, parse dates and numbers, label the discount, repair price, then
quantity, then total, build the item lookup from the repaired rows, fill
missing items from it, drop rows still lacking a measure or a date, and round
quantity to a whole number. It is one lazy plan: the only shuffle is the
lookup aggregate, and the lookup join is broadcast at run time by adaptive
execution when its measured size allows, with a sort-merge join otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.numeric import round_half_even
from retailflow.operators.fence import fence
from retailflow.functions.parsing import (
    discount_label,
    is_missing,
    null_if_token,
    parse_decimal,
    parse_event_time,
    strip_whitespace,
)
from retailflow.session import written
from retailflow.schema import ID_ONCE, MISSING_FLAGS, SILVER_COLUMNS, STRIPPED_TEXT_COLUMNS

# Largest remainder of total / price that still counts as a whole quantity.
WHOLE_TOLERANCE = 1e-8

_STAGE_PREFIX = "_stage_"

#: What repaired rows tell about missing values and repairs, besides their values.
REPAIR_MARKS = (*MISSING_FLAGS.values(), *(_STAGE_PREFIX + m for m in ("price_eligible", "quantity_eligible", "total_eligible")))

MEASURE_OR_DATE = ("price_per_unit", "quantity", "total_spent", "transaction_date")


def _s(name: str) -> str:
    return _STAGE_PREFIX + name


def parse_fields(raw: DataFrame, date_formats=None, keep=()) -> DataFrame:
    """Types the eleven raw text columns.

    Null tokens become null; the six free-text columns lose surrounding white
    space; numbers must be signed decimal text; dates follow the ordered
    formats. Also keeps the raw-missing flags and any extra columns in keep.
    """
    cols = []
    for c in STRIPPED_TEXT_COLUMNS:
        cols.append(strip_whitespace(null_if_token(c)).alias(c))
    for c in ("price_per_unit", "quantity", "total_spent"):
        cols.append(parse_decimal(null_if_token(c)).alias(c))
    cols.append(parse_event_time(null_if_token("transaction_date"), date_formats).alias("transaction_date"))
    cols.append(discount_label("discount_applied").alias("discount_applied"))
    flags = [is_missing(src).alias(flag) for src, flag in MISSING_FLAGS.items()]
    return raw.select(*cols, *flags, *[F.col(k) for k in keep])


def repair_price(df: DataFrame) -> DataFrame:
    """Missing price = total / quantity to the cent, when both are present and quantity is not 0."""
    p, q, t = F.col("price_per_unit"), F.col("quantity"), F.col("total_spent")
    eligible = p.isNull() & t.isNotNull() & q.isNotNull() & (q != 0)
    return df.withColumns(
        {
            _s("price_eligible"): eligible,
            "price_per_unit": F.when(eligible, round_half_even(F.try_divide(t, q))).otherwise(p),
        }
    )


def repair_quantity(df: DataFrame) -> DataFrame:
    """Missing quantity = total / price, only when that ratio is whole (floored remainder <= 1e-8)."""
    p, q, t = F.col("price_per_unit"), F.col("quantity"), F.col("total_spent")
    eligible = q.isNull() & t.isNotNull() & p.isNotNull() & (p != 0)
    ratio = F.try_divide(t, p)
    fill = F.when(eligible & (F.pmod(ratio, F.lit(1.0)) <= WHOLE_TOLERANCE), ratio)
    return df.withColumns({_s("quantity_eligible"): eligible, "quantity": F.coalesce(q, fill)})


def repair_total(df: DataFrame) -> DataFrame:
    """Missing total = price x quantity to the cent, when both are present."""
    p, q, t = F.col("price_per_unit"), F.col("quantity"), F.col("total_spent")
    eligible = t.isNull() & p.isNotNull() & q.isNotNull()
    return df.withColumns(
        {
            _s("total_eligible"): eligible,
            "total_spent": F.when(eligible, round_half_even(p * q)).otherwise(t),
        }
    )


def price_key(c) -> Column:
    """The lookup key of a price: the price rounded half to even to the cent."""
    return round_half_even(c)


def first_items(repaired: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """Per (category, exact price), the item of the row with the smallest order_col (ties: smallest item).

    A minimum combines map-side, so a hot (category, price) pair never gathers in one task.
    """
    rows = repaired.where(
        F.col("category").isNotNull() & F.col("price_per_unit").isNotNull() & F.col("item").isNotNull()
    )
    return rows.groupBy("category", "price_per_unit").agg(
        F.min(F.struct(F.col(order_col).alias("o"), F.col("item").alias("i"))).alias("first")
    )


def merged_first_items(parts: DataFrame) -> DataFrame:
    """The first items of several tables together, from the first items of each."""
    return parts.groupBy("category", "price_per_unit").agg(F.min("first").alias("first"))


def lookup_entries(per_price: DataFrame) -> DataFrame:
    """Item names keyed by (category, price_key), from the first item of each exact price.

    Exact prices that share a cent key are resolved in favour of the entry whose smallest order column is largest
    (ties: largest item).
    """
    return (
        per_price.groupBy(F.col("category"), price_key("price_per_unit").alias("price_key"))
        .agg(F.max("first").alias("entry"))
        .select("category", "price_key", F.col("entry.i").alias("item"))
    )


def item_lookup(repaired: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """Item names keyed by (category, price_key), from all repaired rows."""
    return lookup_entries(first_items(repaired, order_col))


def impute_item(repaired: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fills null items from the lookup; a miss or a null key leaves null. Row count is unchanged."""
    right = lookup.select(
        F.col("category").alias("_lk_category"),
        F.col("price_key").alias("_lk_price_key"),
        F.col("item").alias("_lk_item"),
    )
    joined = repaired.join(
        right,
        (F.col("category") == F.col("_lk_category")) & (price_key("price_per_unit") == F.col("_lk_price_key")),
        "left",
    )
    return joined.withColumns(
        {
            _s("item_imputed"): F.col("item").isNull() & F.col("_lk_item").isNotNull(),
            "item": F.coalesce(F.col("item"), F.col("_lk_item")),
        }
    ).drop("_lk_category", "_lk_price_key", "_lk_item")


def usable(df: DataFrame) -> Column:
    """Rows keep when price, quantity, total and date are all present."""
    return (
        F.col("price_per_unit").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("total_spent").isNotNull()
        & F.col("transaction_date").isNotNull()
    )


def without_id() -> Column:
    """Tells rows without a transaction id apart by their other values; null for rows with one."""
    return F.when(F.col("transaction_id").isNull(), F.xxhash64("customer_id", "item", "total_spent", "transaction_date"))


def mark_single_ids(rows: DataFrame) -> DataFrame:
    """Adds whether a row is the only one with its transaction id; false for a row without id.

    Sorting by a hash first compares numbers, as the ids themselves all begin alike. Rows without an id are spread by
    their other values, so that they never gather in one task.
    """
    same_id = Window.partitionBy(F.xxhash64("transaction_id"), "transaction_id", without_id())
    return rows.withColumn(ID_ONCE, F.col("transaction_id").isNotNull() & (F.count(F.lit(1)).over(same_id) == 1))


def finalize_quantity(df: DataFrame) -> DataFrame:
    """Quantity rounded half to even and stored as a whole number."""
    return df.withColumn("quantity", F.rint(F.col("quantity")).try_cast("bigint"))


def repaired_rows(raw: DataFrame, date_formats=None, keep=()) -> DataFrame:
    """Parsed rows after the three measure repairs, before any row is dropped."""
    # The parsed measures feed every repair condition, so they are fenced once parsed.
    parsed = fence(parse_fields(raw, date_formats, keep), list(MEASURE_OR_DATE))
    parsed = parsed.withColumns({_s("price_parsed_null"): F.col("price_per_unit").isNull()})
    repaired = parsed.transform(repair_price).transform(repair_quantity).transform(repair_total)
    # Measures and date feed the row filter, so they are fenced; text columns stay prunable.
    return fence(repaired, [c for c in repaired.columns if c in MEASURE_OR_DATE or c.startswith(_STAGE_PREFIX)])


def lookup_source(raw: DataFrame, order_col: str = "transaction_id") -> DataFrame:
    """The columns the item lookup reads, parsed and with the price repair applied.

    Quantity and total repairs never change a price, and no row is dropped yet, so
    this narrow projection gives exactly the lookup's source rows while reading and
    parsing only six columns.
    """
    cols = {order_col, "category", "item"}
    parsed = raw.select(
        *[strip_whitespace(null_if_token(c)).alias(c) for c in sorted(cols)],
        *[parse_decimal(null_if_token(c)).alias(c) for c in ("price_per_unit", "quantity", "total_spent")],
    )
    return repair_price(fence(parsed, ["price_per_unit", "quantity", "total_spent"]))


def staged_rows(raw: DataFrame, date_formats=None, keep=(), order_col: str = "transaction_id") -> DataFrame:
    """Every input row with its repaired values, imputed item and audit markers.

    The lookup is written first, so that its size is known when the join is planned:
    a small one is broadcast and no input row is shuffled.
    """
    repaired = repaired_rows(raw, date_formats, keep)
    return impute_item(repaired, written(item_lookup(lookup_source(raw, order_col), order_col), "item-lookup"))


def _final(staged: DataFrame, extra=()) -> DataFrame:
    return staged.where(usable(staged)).transform(finalize_quantity).select(*SILVER_COLUMNS, *extra)


def silver_transactions(raw: DataFrame, date_formats=None, keep=()) -> DataFrame:
    """The 11-column silver table from raw text rows (plus any keep columns). Repeats are kept."""
    return _final(staged_rows(raw, date_formats, keep), keep)


def silver_with_lookup(raw: DataFrame, lookup: DataFrame, keep=()) -> DataFrame:
    """Silver rows from some of the raw rows, with the item lookup that all of them gave."""
    return _final(impute_item(repaired_rows(raw, keep=keep), lookup), keep)


def clean_with_flags(raw: DataFrame, date_formats=None) -> DataFrame:
    """Silver rows plus the five raw missing-value flags."""
    return _final(staged_rows(raw, date_formats), list(MISSING_FLAGS.values()))


def item_lookup_from_raw(raw: DataFrame, date_formats=None) -> DataFrame:
    """The item lookup exactly as silver cleaning builds it from raw rows."""
    return item_lookup(lookup_source(raw))


def repair_audit(raw: DataFrame, date_formats=None) -> DataFrame:
    """One-pass counts of missing values, repair effects and dropped rows."""
    st = staged_rows(raw, date_formats)
    return audit_counts(st, usable(st))


def audit_counts(st: DataFrame, ok: Column) -> DataFrame:
    """The repair audit of staged rows, of which those with ok are kept."""
    flag = {src: F.col(f) for src, f in MISSING_FLAGS.items()}
    return st.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(flag["item"]).alias("item_missing"),
        F.count_if(flag["price_per_unit"]).alias("price_missing"),
        F.count_if(flag["quantity"]).alias("quantity_missing"),
        F.count_if(flag["total_spent"]).alias("total_missing"),
        F.count_if(flag["discount_applied"]).alias("discount_missing"),
        F.count_if(F.col(_s("price_eligible"))).alias("price_eligible"),
        F.count_if(F.col(_s("price_eligible")) & F.col("price_per_unit").isNotNull()).alias("price_repaired"),
        F.count_if(F.col(_s("quantity_eligible"))).alias("quantity_eligible"),
        F.count_if(F.col(_s("quantity_eligible")) & F.col("quantity").isNotNull()).alias("quantity_repaired"),
        F.count_if(F.col(_s("total_eligible"))).alias("total_eligible"),
        F.count_if(F.col(_s("total_eligible")) & F.col("total_spent").isNotNull()).alias("total_repaired"),
        F.count_if(F.col(_s("item_imputed"))).alias("item_imputed"),
        F.count_if(~ok).alias("rows_dropped"),
        F.count_if(ok).alias("rows_out"),
    )


def rejection_reason() -> Column:
    """bad_date when the date is missing or unreadable, missing_measure when a measure is
    still missing after repair, else null (the row is kept)."""
    return F.when(F.col("transaction_date").isNull(), F.lit("bad_date")).when(
        F.col("price_per_unit").isNull() | F.col("quantity").isNull() | F.col("total_spent").isNull(),
        F.lit("missing_measure"),
    )
