"""An optimization fence that keeps computed columns computed once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, cols=None) -> DataFrame:
    """Passes every row through unchanged, emitting cols (default: all columns) from a
    one-element generator.

    Downstream filters and projections then refer to those columns instead of
    repeating the expressions that produced them. Without it the optimizer
    substitutes long parse-and-repair expressions into every later predicate
    (computing them twice) and, when the inputs are themselves expressions,
    grows them multiplicatively. Columns outside cols pass beside the generator,
    so queries that do not read them still prune them. No shuffle, no extra pass.
    """
    cols = list(df.columns) if cols is None else list(cols)
    rest = [c for c in df.columns if c not in cols]
    return df.select(*rest, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))
