"""Parsing raw text into typed values.

Every function returns a Column built from Spark built-ins, so parsing stays in
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV reader treats as a missing value: the standard null tokens.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Accepted transaction-date formats, tried in this order (day first before month first).
DATE_FORMATS = ["yyyy-M-d", "d/M/yyyy", "d-M-yyyy", "M/d/yyyy", "yyyy-M-d H:m:s"]

# Signed decimal text with an optional exponent; nothing else is a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DATETIME_PATTERN = r"^(\S+) ([0-9]{1,2}):([0-9]{1,2}):([0-5]?[0-9])\z"


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the raw value is null or one of the standard null tokens."""
    c = as_column(c)
    return c.isNull() | c.isin(NULL_TOKENS)


def null_if_token(c) -> Column:
    """The raw text, or null when it is missing."""
    c = as_column(c)
    return F.when(~is_missing(c), c)


def strip_whitespace(c) -> Column:
    """Removes leading and trailing Unicode white space; case and inner spaces are kept."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def parse_decimal(c) -> Column:
    """Double value of signed decimal text; junk, NaN and infinities (also from an
    exponent too large for a double, such as 1e400) give null."""
    c = as_column(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def _parse_with_format(c: Column, fmt: str) -> Column:
    if " " not in fmt:
        # A failed parse is slow, and text without the format's separator can only fail.
        return F.when(c.contains("/" if "/" in fmt else "-"), F.try_to_date(c, fmt)).cast("timestamp_ntz")
    # Date and time parts are assembled without a time zone, so no session
    # zone or daylight-saving gap can move the wall-clock value.
    date_fmt = fmt.split(" ")[0]
    day = F.try_to_date(F.regexp_extract(c, _DATETIME_PATTERN, 1), date_fmt)
    hour, minute, second = (F.regexp_extract(c, _DATETIME_PATTERN, i).try_cast("int") for i in (2, 3, 4))
    return F.when(
        c.rlike(_DATETIME_PATTERN),
        F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second),
    )


def parse_event_time(c, formats=None) -> Column:
    """Timestamp without zone from the first format that reads the text, else null."""
    c = as_column(c)
    formats = DATE_FORMATS if formats is None else list(formats)
    return F.coalesce(*[_parse_with_format(c, f) for f in formats])


def discount_label(c) -> Column:
    """Yes for true spellings, No for false spellings, Not Applicable otherwise."""
    c = as_column(c)
    return (
        F.when(c.isin("True", "TRUE", "true"), F.lit("Yes"))
        .when(c.isin("False", "FALSE", "false"), F.lit("No"))
        .otherwise(F.lit("Not Applicable"))
    )
