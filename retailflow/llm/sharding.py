"""Contiguous shards of near equal size, cut from global prefix sums of bytes."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import Workspace, input_table

_OWN = ["_size", "_part", "_row", "_before"]


def _running(batches):
    """Numbers the rows of a partition and adds the bytes that stand before each."""
    part, row, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("_size").to_numpy()
        ends = total + np.cumsum(sizes)
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(row + np.arange(n)), pa.array(ends - sizes)],
            [*batch.schema.names, *_OWN[1:]])
        if n:
            row, total = row + n, int(ends[-1])


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """Puts docs, ordered by id, into `shards` contiguous shards of near equal bytes.

    Returns the columns of docs plus shard (from 0) and slot (gapless from 0 in
    each shard, in id order); columns of docs with those names are replaced. A
    document weighs the UTF-8 bytes of its text plus one, and belongs to the shard in
    which its middle byte falls, so a shard misses its target by half a document at
    each end at most; where one text outweighs whole shards, some stay empty.

    Documents are range-partitioned and written once. Each partition sums its own
    bytes; only these totals, one row per partition, are added up globally. Null
    ids come first, equal ids follow the hash of their text, and a null text has
    no bytes. No rows give no rows.
    """
    work = Workspace(docs.sparkSession, "shards")
    # Documents travel as one column, so their own columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("_size"))
    order = [F.col("doc")[id_col], F.xxhash64(F.col("doc")[text_col])]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    ordered = work.save(rows.mapInArrow(_running, types + ", _part int, _row long, _before long"), "ordered")

    parts = ordered.groupBy("_part").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                         F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows_before"),
                         F.sum("bytes").over(everything).alias("_total"))
    parts = work.save(parts, "totals")  # one row per partition, and of a known size when it is joined
    middle = F.col("_bytes_before") + F.col("_before") + F.col("_size") / 2
    placed = (ordered.join(parts, "_part")
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int"))
              .withColumn("_place", F.col("_rows_before") + F.col("_row")))
    firsts = work.save(placed.groupBy("shard").agg(F.min("_place").alias("_first")), "firsts")
    return (placed.join(firsts, "shard").withColumn("slot", F.col("_place") - F.col("_first"))
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard into a folder of its own, shard=0 and up."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents, balanced by bytes: each document's size, checksum and place."""
    placed = balanced_shards(input_table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
