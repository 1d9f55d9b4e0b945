"""Calendar parts used by the marts, the feature table and the forecast."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.parsing import as_column


def day_of_week_sunday0(d) -> Column:
    """Sunday 0 to Saturday 6."""
    return (F.dayofweek(as_column(d)) - 1).cast("bigint")


def weekend_flag(d) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(as_column(d)).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def month_abbrev(month_number) -> Column:
    """English three-letter month name for a month number 1-12."""
    m = as_column(month_number).cast("int")
    return F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMM")


def day_name(d) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(as_column(d), "EEEE")


def weekday_name_sunday0(n) -> Column:
    """Full English weekday name for Sunday 0 to Saturday 6."""
    # 2000-01-02 was a Sunday.
    return F.date_format(F.date_add(F.lit("2000-01-02").cast("date"), as_column(n).cast("int")), "EEEE")
