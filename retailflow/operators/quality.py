"""Profiling and data-quality checks. Each returns a DataFrame instead of printing.

Per-column statistics are computed in a single aggregation pass over the input
and then unpivoted, so a check costs one scan however many columns it covers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.numeric import approx_equal, round_half_away
from retailflow.functions.parsing import as_column
from retailflow.operators.quantiles import exact_quantiles


def _type_name(dtype) -> str:
    return dtype.simpleString().lower()


def _unpivot_struct(df: DataFrame, per_column: dict, fields: list) -> DataFrame:
    """One aggregation row holding a struct per column -> one row per column."""
    agg = df.agg(
        *[F.struct(*[e.alias(f) for f, e in zip(fields, exprs)]).alias(f"c{i}") for i, exprs in enumerate(per_column.values())]
    )
    names = list(per_column.keys())
    stacked = F.array(
        *[F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(n).alias("column_name"), F.col(f"c{i}").alias("s"))
          for i, n in enumerate(names)]
    )
    return agg.select(F.inline(stacked)).select("position", "column_name", *[F.col(f"s.{f}").alias(f) for f in fields])


def table_profile(df: DataFrame) -> DataFrame:
    """Per column in schema order: position, type, non-null count and the table's row count."""
    types = {f.name: _type_name(f.dataType) for f in df.schema.fields}
    prof = _unpivot_struct(df, {c: [F.count(F.col(c))] for c in df.columns}, ["non_null"])
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    type_map = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    # prof and total are both single-pass global aggregates; total has exactly one row.
    return prof.join(F.broadcast(total), how="cross").select(
        "position", "column_name", type_map[F.col("column_name")].alias("data_type"),
        F.col("non_null").cast("bigint"), F.col("total_rows").cast("bigint"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, all columns in one pass."""
    prof = _unpivot_struct(df, {c: [F.count_if(F.col(c).isNull())] for c in df.columns}, ["null_count"])
    return prof.select("column_name", F.col("null_count").cast("bigint"))


def describe_numeric(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Moments and extremes come from one aggregation pass; quartiles from a
    distributed exact selection, so no task ever holds a whole column.
    """
    per = {}
    for c in cols:
        x = F.col(c).cast("double")
        per[c] = [F.count(x).cast("bigint"), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]
    moments = _unpivot_struct(df, per, ["count", "mean", "stddev", "min", "max"])
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    quartiles = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return moments.join(quartiles, "column_name", "left").orderBy("position").select(
        "column_name", "count", "mean", "stddev", "min", "q1", "median", "q3", "max"
    )


def describe_categorical(df: DataFrame, cols) -> DataFrame:
    """Per text column: non-null count, distinct values, the most frequent value and its count.

    Values are counted per (column, value) with a map-side combine; the top value
    is a max_by over those counts, so no column's values gather in one place.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")).select("kv.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
        # Highest count first; among equals the smallest value, via the negated rank key.
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("top_entry"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    return names.join(best, "column_name", "left").orderBy("pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("top_entry.v").alias("top"),
        (-F.col("top_entry.neg_n")).cast("bigint").alias("freq"),
    )


def row_digest(cols) -> Column:
    """The SHA-256 of a row's values, each with its length, so that only rows equal in all cols (nulls equal) share it."""
    text = [F.col(c).cast("string") for c in cols]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256))


def duplicate_rows(df: DataFrame, cols) -> DataFrame:
    """Rows repeating an earlier row over cols (nulls equal): sum of (group size - 1).

    Rows are compared by their digest, so 32 bytes of each are shuffled, however wide they are.
    """
    return df.groupBy(row_digest(cols).alias("digest")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs more than once, with the number of occurrences."""
    w = Window.partitionBy(key)
    return df.withColumn("occurrences", F.count(F.lit(1)).over(w).cast("bigint")).where(F.col("occurrences") > 1)


def key_uniqueness(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct(F.col(key)).cast("bigint").alias("unique_transaction_ids"),
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column, each counted from a scan of its own column."""
    counts = [df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_values"))
              for c in df.columns]
    return reduce(DataFrame.union, counts)


def value_counts(df: DataFrame, cols) -> DataFrame:
    """Frequency of each raw value (null included) per column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")).select("kv.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def date_coverage(parsed: DataFrame, col: str = "transaction_date") -> DataFrame:
    """First and last parsed timestamp, all rows, unreadable rows and distinct days."""
    c = F.col(col)
    return parsed.agg(
        F.min(c).alias("first_date"),
        F.max(c).alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(c.isNull()).cast("bigint").alias("unparsed_rows"),
        F.count_distinct(F.to_date(c)).cast("bigint").alias("distinct_days"),
    )


def total_mismatches(silver: DataFrame, atol: float = 1e-8, rtol: float = 1e-5) -> DataFrame:
    """Rows where price x quantity and total differ beyond the relative tolerance."""
    prod = F.col("price_per_unit") * F.col("quantity")
    complete = F.col("price_per_unit").isNotNull() & F.col("quantity").isNotNull() & F.col("total_spent").isNotNull()
    return silver.agg(
        F.count_if(complete).cast("bigint").alias("checked_rows"),
        F.count_if(complete & ~approx_equal(prod, "total_spent", atol, rtol)).cast("bigint").alias("mismatched_rows"),
    )


def total_mismatches_cents(silver: DataFrame) -> DataFrame:
    """Rows where price x quantity and total differ once each is rounded to the cent (half away from zero)."""
    prod = round_half_away(F.col("price_per_unit") * F.col("quantity"), 2)
    tot = round_half_away(F.col("total_spent"), 2)
    return silver.agg(
        F.count(F.lit(1)).cast("bigint").alias("checked_rows"),
        F.count_if(prod != tot).cast("bigint").alias("mismatched_rows"),
    )


def shortest_decimal(c) -> Column:
    """A double as the shortest decimal text that reads back as the same value, such as 4.5 or 12000000.0, without exponent."""
    text = as_column(c).cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def dependency_violations(parsed: DataFrame) -> DataFrame:
    """Left-hand sides that determine more than one value:
    item -> category, and (category, price) -> item."""
    item_rule = (
        parsed.where(F.col("item").isNotNull() & F.col("category").isNotNull())
        .groupBy("item").agg(F.count_distinct("category").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("item_to_category").alias("rule"), F.col("item").alias("lhs"), F.col("n").cast("bigint").alias("distinct_values"))
    )
    price_rule = (
        parsed.where(F.col("category").isNotNull() & F.col("price_per_unit").isNotNull() & F.col("item").isNotNull())
        .groupBy("category", "price_per_unit").agg(F.count_distinct("item").alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("category_price_to_item").alias("rule"),
            F.concat_ws("|", F.col("category"), shortest_decimal("price_per_unit")).alias("lhs"),
            F.col("n").cast("bigint").alias("distinct_values"),
        )
    )
    return item_rule.unionByName(price_rule)


def unparsed_values(raw: DataFrame, raw_col: str, parsed: Column) -> DataFrame:
    """Distinct raw values (null included) whose parse is null, with their row counts."""
    return (
        raw.where(parsed.isNull())
        .groupBy(F.col(raw_col).alias("raw_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )


#: How many of the earliest rows are looked at first for sample values.
HEAD_ROWS = 1000


def first_distinct_values(df: DataFrame, cols, order_col: str = "transaction_id", n: int = 5) -> DataFrame:
    """Per column, the first n distinct non-null values by the smallest order_col at which
    each appears (ties by value).

    Most are among the earliest rows. For a column that has fewer there, each further pass finds the earliest value
    not found yet, so a task holds one candidate per column however many distinct values there are.
    """
    text = df.select(F.col(order_col).alias("_place"), *[F.col(c).cast("string").alias(c) for c in cols])
    head = text.orderBy(F.col("_place").asc_nulls_last()).limit(HEAD_ROWS).collect()
    # Rows that share the last place may have been cut off.
    whole = [r for r in head if r["_place"] is not None and r["_place"] != head[-1]["_place"]]
    found = {c: list(dict.fromkeys(v for _, v in sorted((r["_place"], r[c]) for r in whole if r[c] is not None)))[:n] for c in cols}
    unfinished = [c for c in cols if len(found[c]) < n]
    while unfinished:
        candidate = lambda c: F.struct(F.col("_place").isNull().alias("unplaced"), F.col("_place").alias("place"), F.col(c).alias("value"))
        firsts = text.agg(*[F.min(F.when(F.col(c).isNotNull() & ~F.col(c).isin(found[c]), candidate(c))) for c in unfinished]).first()
        more = [(c, first["value"]) for c, first in zip(unfinished, firsts) if first is not None]
        for c, value in more:
            found[c].append(value)
        unfinished = [c for c, _ in more if len(found[c]) < n]
    rows = [(c, i + 1, value) for c, values in found.items() for i, value in enumerate(values)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position bigint, value string")
