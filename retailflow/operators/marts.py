"""Gold marts: aggregates of the silver table.

Every mart groups silver by its keys. Sums and means combine map-side; each
exact distinct count is an aggregation on (group key, value) first, so even a
hot group (a shared walk-in customer, a busy day) is spread over many tasks
before its final count. Windows only ever run over the reduced daily or monthly
rows, partitioned by series.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions.calendar import day_of_week_sunday0, month_abbrev, weekend_flag
from retailflow.operators.timeseries import lag_features, period_growth, previous_period, rolling_average
from retailflow.schema import ID_ONCE


def _revenue() -> Column:
    return F.sum("total_spent")


def distinct_orders(silver: DataFrame) -> Column:
    """The number of distinct transaction ids in a group.

    Where silver tells which ids come once, these rows are counted, which combines map-side to one number a group. Only
    the few ids that come again are compared.
    """
    if ID_ONCE not in silver.columns:
        return F.count_distinct("transaction_id")
    return F.count_if(F.col(ID_ONCE)) + F.count_distinct(F.when(~F.col(ID_ONCE), F.col("transaction_id")))


def _distinct_counts(rows: DataFrame, keys, columns: dict) -> DataFrame:
    """The number of distinct values of some columns in each group, by the name each number gets."""
    values = rows.select(*keys, *columns.values()).distinct()
    count = F.count if len(columns) == 1 else F.count_distinct
    return values.groupBy(*values.columns[:len(keys)]).agg(*[count(c).alias(name) for name, c in columns.items()])


def grouped(silver: DataFrame, keys, measures, orders: str, *distinct: dict) -> DataFrame:
    """Measures of each group, its number of distinct transaction ids as orders, and other distinct counts.

    Each dict of distinct maps names to columns that are counted in one scan. With several distinct counts in a single
    aggregation, Spark repeats every row for each of them and keeps all measures for each value. So where silver is stored
    with the mark of ids that come once, the measures and each distinct count are scans of their own columns, put together
    by group.
    """
    if not distinct or ID_ONCE not in silver.columns:
        counts = [F.count_distinct(c).alias(name) for columns in distinct for name, c in columns.items()]
        return silver.groupBy(*keys).agg(*measures, distinct_orders(silver).alias(orders), *counts)
    totals = silver.groupBy(*keys).agg(*measures, F.count_if(ID_ONCE).alias(orders))
    counts = [_distinct_counts(silver.where(~F.col(ID_ONCE)), keys, {orders: "transaction_id"})]
    counts += [_distinct_counts(silver, keys, columns) for columns in distinct]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [totals, *counts])
    names, summed = totals.columns[:len(keys)], {orders, *(name for columns in distinct for name in columns)}
    return parts.groupBy(*names).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) if c in summed else F.max(c).alias(c)
                                       for c in parts.columns[len(keys):]])


def _quantity() -> Column:
    return F.sum("quantity").cast("bigint")


def _aov() -> Column:
    return F.avg("total_spent")


#: Customers are counted in the same way in all marts.
_CUSTOMERS = {"unique_customers": "customer_id"}


_ORDER_MEASURES = ("total_quantity_sold", "total_revenue", "avg_order_value")


def _order_measures() -> list:
    return [c.alias(name) for c, name in zip((_quantity(), _revenue(), _aov()), _ORDER_MEASURES)]


def _day(c: str = "transaction_date") -> Column:
    return F.to_date(F.col(c))


def daily_sales_summary(silver: DataFrame, keys=()) -> DataFrame:
    """Revenue, orders, average ticket, units and customers per calendar day with rows (per series in keys)."""
    measures = [_revenue().alias("total_revenue"), _aov().alias("avg_order_value"), _quantity().alias("total_quantity_sold")]
    return grouped(silver, [*keys, _day().alias("date")], measures, "total_orders", _CUSTOMERS).select(
        *keys, "date", "total_revenue", "total_orders", "avg_order_value", "total_quantity_sold", "unique_customers")


def product_performance(silver: DataFrame) -> DataFrame:
    """Per (item, category): units, revenue, mean unit price, orders and customers."""
    measures = [_quantity().alias("total_quantity_sold"), _revenue().alias("total_revenue"), F.avg("price_per_unit").alias("avg_unit_price")]
    return grouped(silver, ["item", "category"], measures, "transaction_count", _CUSTOMERS)


def monthly_totals(silver: DataFrame, keys=()) -> DataFrame:
    """Monthly revenue, orders, units and customers, per series in keys."""
    month = F.date_trunc("month", F.col("transaction_date"))
    measures = [_revenue().alias("revenue"), _quantity().alias("quantity_sold")]
    return grouped(silver, [*keys, month.alias("_month")], measures, "order_count", _CUSTOMERS).withColumns(
        {
            "year": F.year("_month").cast("bigint"),
            "month_number": F.month("_month").cast("bigint"),
        }
    ).drop("_month")


def monthly_growth(totals: DataFrame, keys=()) -> DataFrame:
    """Monthly totals with the previous present month's revenue and the growth percentage, per series in keys."""
    keys = list(keys)
    named = totals.withColumn("month_name", month_abbrev("month_number"))
    with_prev = previous_period(named, "revenue", ["year", "month_number"], keys, "prev_month_revenue")
    with_growth = with_prev.withColumn("growth_pct", period_growth("revenue", "prev_month_revenue"))
    return with_growth.select(
        *keys,
        "year",
        "month_number",
        "month_name",
        "revenue",
        "order_count",
        "quantity_sold",
        "unique_customers",
        "prev_month_revenue",
        "growth_pct",
    )


def monthly_trends(silver: DataFrame, keys=()) -> DataFrame:
    """Monthly revenue, orders, units and customers with the previous present month's
    revenue and the growth percentage, per series in keys."""
    return monthly_growth(monthly_totals(silver, keys), keys)


def payment_analysis(silver: DataFrame) -> DataFrame:
    """Orders, revenue, mean transaction value and units per payment method."""
    measures = [_revenue().alias("total_revenue"), _aov().alias("avg_transaction_value"), _quantity().alias("total_quantity_sold")]
    return grouped(silver, ["payment_method"], measures, "total_transactions").select(
        "payment_method", "total_transactions", "total_revenue", "avg_transaction_value", "total_quantity_sold")


def category_analysis(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue, mean order value and item variety per category."""
    return grouped(silver, ["category"], _order_measures(), "total_orders", {"unique_items": "item"}).select(
        "category", "total_orders", *_ORDER_MEASURES, "unique_items")


def location_analysis(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue, mean order value and customers per location as stored."""
    return grouped(silver, ["location"], _order_measures(), "total_orders", _CUSTOMERS).select(
        "location", "total_orders", *_ORDER_MEASURES, "unique_customers")


def discount_analysis(silver: DataFrame) -> DataFrame:
    """Orders, units, revenue and mean order value per discount label."""
    return grouped(silver, ["discount_applied"], _order_measures(), "total_orders").select(
        "discount_applied", "total_orders", *_ORDER_MEASURES)


def customer_analysis(silver: DataFrame) -> DataFrame:
    """Per customer: orders, units, revenue, mean order value, first and last purchase day."""
    dates = [F.to_date(F.min("transaction_date")).alias("first_purchase_date"), F.to_date(F.max("transaction_date")).alias("last_purchase_date")]
    return grouped(silver, ["customer_id"], [*_order_measures(), *dates], "total_orders").select(
        "customer_id", "total_orders", *_ORDER_MEASURES, "first_purchase_date", "last_purchase_date")


def _share_of_rows(cond: Column) -> Column:
    return F.try_divide(F.count_if(cond).cast("double"), F.count(F.lit(1)).cast("double"))


def _mix_ratio_aggs() -> list:
    loc, disc = F.col("location"), F.col("discount_applied")
    return [
        _share_of_rows(loc == "Online").alias("online_order_ratio"),
        _share_of_rows(loc == "In-store").alias("instore_order_ratio"),
        _share_of_rows(disc == "Yes").alias("discount_yes_ratio"),
        _share_of_rows(disc == "No").alias("discount_no_ratio"),
        _share_of_rows(disc == "Not Applicable").alias("discount_not_applicable_ratio"),
    ]


def daily_mix_ratios(silver: DataFrame, keys=()) -> DataFrame:
    """Each day's share of rows per channel and per discount label (case-sensitive)."""
    return silver.groupBy(*keys, _day().alias("date")).agg(*_mix_ratio_aggs())


def daily_measures(silver: DataFrame, keys=()) -> DataFrame:
    """Each day's measures, mix ratios and calendar parts, per series in keys: the features that need no other day."""
    measures = [
        _revenue().alias("daily_revenue"),
        _quantity().alias("daily_quantity_sold"),
        _aov().alias("avg_order_value"),
        F.avg("price_per_unit").alias("avg_price_per_unit"),
        *_mix_ratio_aggs(),
    ]
    goods = {"unique_items_sold": "item", "unique_categories_sold": "category"}
    daily = grouped(silver, [*keys, _day().alias("date")], measures, "daily_order_count", _CUSTOMERS, goods)
    d = F.col("date")
    return daily.withColumns(
        {
            "year": F.year(d).cast("bigint"),
            "month": F.month(d).cast("bigint"),
            "day": F.dayofmonth(d).cast("bigint"),
            "day_of_week": day_of_week_sunday0(d),
            "weekend_flag": weekend_flag(d),
        }
    )


def earlier_days(daily: DataFrame, keys=(), rolling_frame=(-6, 0), rolling_places=2) -> DataFrame:
    """Adds lags and the rolling mean of revenue, which count present rows, not calendar days."""
    lagged = lag_features(daily, "daily_revenue", (1, 7), ["date"], list(keys))
    return rolling_average(lagged, "daily_revenue", ["date"], list(keys), "rolling_avg_7", rolling_frame, rolling_places)


def ml_features(silver: DataFrame, keys=(), rolling_frame=(-6, 0), rolling_places=2) -> DataFrame:
    """The daily feature table, one row per present day (per series in keys).

    rolling_frame (-6, 0) includes the current day and is rounded to rolling_places; (-7, -1) with rolling_places
    None gives the leak-free variant, the plain mean of up to seven earlier days.
    """
    return earlier_days(daily_measures(silver, keys), keys, rolling_frame, rolling_places)


MART_BUILDERS = {
    "daily_sales_summary": daily_sales_summary,
    "product_performance": product_performance,
    "monthly_trends": monthly_trends,
    "payment_analysis": payment_analysis,
    "category_analysis": category_analysis,
    "location_analysis": location_analysis,
    "discount_analysis": discount_analysis,
    "customer_analysis": customer_analysis,
    "ml_features": ml_features,
}
