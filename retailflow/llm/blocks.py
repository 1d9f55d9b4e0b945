"""Comparing all members of groups with each other, in blocks of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_parts(members: DataFrame, group: str, member: str, size, budget: int) -> DataFrame:
    """Adds how many parts each group is cut into, and each member's part.

    A group whose sizes add up to more than `budget` is cut by member hash.
    """
    totals = members.groupBy(group).agg(F.ceil(F.sum(size) / F.lit(budget)).cast("int").alias("parts"))
    return members.join(totals, group).withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))


def meet(members: DataFrame) -> DataFrame:
    """Copies each member to the pairs of parts (i, j) in which it meets all members of its group.

    The pair (i, j) is one task's work and holds two parts at most, so no task
    gathers a whole large group; a group of one part is the single pair (0, 0).
    """
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return (members.select("*", others)
            .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
            .drop("other", "parts"))


def runs(batches, keys):
    """The Arrow rows of each run of equal keys, over batches sorted by those keys."""
    held, held_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        starts = np.concatenate([[0], np.flatnonzero(change), [batch.num_rows]])
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != held_key:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held_key = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def join_forest(rows: np.ndarray, cols: np.ndarray, n: int):
    """Of links rows[k] - cols[k] among n nodes, a subset that joins the same nodes."""
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(rows.tolist(), cols.tolist())):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(k)
    return np.array(kept, dtype=np.int64)
