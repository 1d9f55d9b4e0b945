"""Connected components of a link table, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import Workspace


def _fingerprint(edges: DataFrame):
    row = edges.select(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame, a: str = "a", b: str = "b", workspace: Workspace = None) -> DataFrame:
    """(node, component) for every node of a link, the component being its smallest node.

    Each round points the larger neighbours of every node, then the smaller ones,
    at the smallest node known there, until all components are stars. Links to
    themselves or with a null end are ignored. Rounds are written tables of at
    most as many rows as there are links; no component meets in one task: minima
    are combined before their shuffle, and joins on a hub may be split.
    """
    work = workspace or Workspace(links.sparkSession, "components")
    edges = work.save(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("hi"), F.least(a, b).cast("long").alias("lo")).distinct(),
        "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter("v > u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        large = work.save(large, "large")
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi")
                 .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                 .select("e.hi", "e.lo").filter("hi != lo").distinct())
        small = work.save(small, "small")
        now = _fingerprint(small)
        work.drop(edges)
        work.drop(large)
        edges = small
        if now == state:
            break
        state = now
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(edges.select("lo", "lo")).distinct())


def linked_classes(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """One row per row of `rows` (id, node): id, class_id, n_links and kept.

    `nodes` (node, first_id, copies) are groups of equal rows. `links` (a, b, links) holds
    how many rows outside its group each node a is linked with, spread over any number
    of entries without b, and enough links a - b to join every class. Rows without
    an id or a node stand alone.
    """
    counts = links.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(links.filter("b is not null"))
    nodes = nodes.select("node", "first_id", "copies").join(joined, "node", "left").join(counts, "node", "left")
    smallest = nodes.filter("component is not null").groupBy("component").agg(F.min("first_id").alias("smallest"))
    nodes = nodes.join(smallest, "component", "left").select(
        "node", F.coalesce("smallest", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("id").isNotNull() & F.col("class_id").isNotNull()
    return rows.select("id", "node").join(nodes, "node", "left").select(
        "id", F.when(known, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(known, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        F.when(known, F.col("class_id") == F.col("id")).otherwise(F.lit(True)).alias("kept"))
