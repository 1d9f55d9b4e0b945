"""Near-duplicate vectors by nearest-neighbour descent.

Every vector keeps a short list of its nearest neighbours. Lists start from vectors that lie on the same side of a few
random hyperplanes, and are refined by comparing the neighbours of each vector with each other. Vectors whose similarity
reaches the threshold are joined. A list that is full of such links is enlarged: joined vectors move from the list to the
vector's component, which has no limit, and make room for others. An audit compares a sample with all vectors; until it
has found enough of the links, the search goes on from new hyperplanes. Joined vectors are finally compared exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm import blocks
from retailflow.llm.components import connected_components, linked_classes
from retailflow.llm.storage import Workspace, input_table

#: Neighbours that a vector's list holds besides its component, and refinements after each new start.
NEIGHBOURS, REFINEMENTS = 6, 2
#: Chance at which one start from hyperplanes brings two vectors at the threshold together.
START_RECALL = 0.8
#: Starts before the search gives up.
MOST_STARTS = 12
#: The audit ends when so many vectors with links, or so many vectors at all, have been compared with all others.
AUDITED_LINKED, AUDITED = 100, 16_384
#: Hyperplanes of a round at most.
MOST_BITS = 24
#: Vectors that one part of a bucket or group may hold.
PART_VECTORS = 1024
#: Searches compare vectors of one byte per dimension; links within this margin are left to the exact comparison.
MARGIN = 0.01


def _normaliser(batches):
    """(id, label, vector) to (id, label, unit): bytes of the unit vector in double precision, null if it has none."""
    for batch in batches:
        units = []
        for label, vector in zip(batch.column(1), batch.column(2)):
            unit = None
            if label.is_valid and vector.is_valid and vector.values.null_count == 0:
                x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(x).max(initial=0.0)
                if np.isfinite(largest) and largest > 0:
                    x = x / largest
                    unit = (x / np.sqrt(x @ x)).tobytes()
            units.append(unit)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["id", "label", "unit"])


def _matrix(column, kind=np.float64) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def _sketches(units: np.ndarray) -> list:
    """Each row as bytes of one signed byte per dimension, scaled by its largest entry."""
    return [row.tobytes() for row in np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True))).astype(np.int8)]


def _directions(column) -> np.ndarray:
    """The unit vectors that sketches stand for."""
    x = _matrix(column, np.int8).astype(np.float32)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _projector(start: int, carry_sketches: bool):
    """Deals each vector into one bucket per round, by the sides of its first `bits` hyperplanes it lies on."""
    def project(batches):
        for batch in batches:
            lengths = np.array([len(u) for u in batch.column("unit").to_pylist()])
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                x = _matrix(part.column("unit")).astype(np.float32)
                bits, rounds = part.column("bits").to_numpy(), part.column("rounds").to_numpy()
                part = part.select(["group", "node"])
                if carry_sketches:
                    part = part.append_column("sketch", pa.array(_sketches(x), pa.binary()))
                for r in range(int(rounds.max())):
                    own = np.flatnonzero(rounds > r)
                    planes = np.random.default_rng([start, r]).standard_normal((MOST_BITS, x.shape[1])).astype(np.float32)
                    side = (x[own] @ planes.T > 0) @ (np.int64(1) << np.arange(MOST_BITS, dtype=np.int64))
                    side &= (np.int64(1) << bits[own].astype(np.int64)) - 1
                    dealt = part.take(pa.array(own))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), r, np.int64)), pa.array(side), *dealt.columns],
                                                     ["round", "side", *dealt.schema.names])
    return project


def _dealt(nodes: DataFrame, start: int, carry_sketches: bool) -> DataFrame:
    schema = "round long, side long, group long, node long" + ", sketch binary" * carry_sketches
    return nodes.select("group", "node", "unit", "bits", "rounds").mapInArrow(_projector(start, carry_sketches), schema).withColumn(
        "pivot", F.xxhash64("round", "group", "side"))


def _rounds(bits: int, threshold: float, recall: float) -> int:
    """Rounds after which two vectors at the threshold have shared a bucket with a chance of `recall`."""
    shared = (1 - np.arccos(threshold) / np.pi) ** bits
    return 1 if shared >= recall else int(np.ceil(np.log(1 - recall) / np.log(1 - shared)))


def _search_plan(nodes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(group, bits, rounds) of the groups too large to compare all with all: the cheapest search that reaches `recall`.

    More hyperplanes make smaller buckets but need more rounds. One round's hyperplanes tell how crowded
    each group's buckets are, so a group of close vectors gets a plan by its own buckets, not by its size alone.
    """
    choices = [(bits, _rounds(bits, threshold, recall)) for bits in range(0, MOST_BITS + 1 if recall < 1 else 1, 2)]
    choice = F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), F.lit(r).alias("rounds")) for b, r in choices])).alias("choice")
    sides = (_dealt(nodes.withColumns({"bits": F.lit(MOST_BITS), "rounds": F.lit(1)}), 0, False)
             .groupBy("group", "side").agg(F.count(F.lit(1)).alias("n")))
    buckets = (sides.select("group", "side", "n", choice)
               .groupBy("group", "choice", F.expr("side & (shiftleft(1L, choice.bits) - 1)").alias("side")).agg(F.sum("n").alias("n")))
    # Dealing a vector out costs about as much as comparing it with half a part.
    cost = F.col("choice.rounds") * F.sum(F.col("n") * (F.col("n") + F.lit(PART_VECTORS / 2)))
    return (buckets.groupBy("group", "choice").agg(cost.alias("cost")).groupBy("group").agg(F.min_by("choice", "cost").alias("choice"))
            .select("group", "choice.bits", "choice.rounds").filter("bits > 0"))


def _stars(linked: np.ndarray):
    """Everything that links reach from each other, each joined with the first of its kind."""
    waiting = linked.any(axis=1)
    firsts, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in np.flatnonzero(waiting).tolist():
        if not waiting[k]:
            continue
        reached, edge = np.zeros(len(linked), bool), np.array([k])
        while len(edge):
            reached[edge] = True
            edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
        waiting &= ~reached
        reached[k] = False
        others.append(np.flatnonzero(reached))
        firsts.append(np.full(len(others[-1]), k))
    return np.concatenate(firsts), np.concatenate(others)


def _searcher(threshold: float):
    """Arrow function over vectors that meet at a pivot: joined pairs (no cosine), and each vector's nearest others.

    Joined pairs connect all vectors that links connect there. The nearest others lie outside a vector's component and
    are nearer than those its list already has.
    """
    def search(batches):
        for run in blocks.runs(batches, ["pivot", "i", "j"]):
            if run.num_rows < 2:
                continue
            node, at = np.unique(run.column("node").to_numpy(), return_index=True)
            x, component, least = (_directions(run.column("sketch").take(pa.array(at))), run.column("component").to_numpy()[at],
                                   run.column("least").to_numpy()[at])
            cosine = x @ x.T
            linked = cosine >= threshold
            np.fill_diagonal(linked, False)
            firsts, others = _stars(linked)
            star = np.arange(len(node))
            star[others] = firsts
            cosine[(star[:, None] == star) | (component[:, None] == component)] = -2
            k = min(NEIGHBOURS, len(node) - 1)
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            value = np.take_along_axis(cosine, near, axis=1)
            row, col = np.nonzero(value > np.maximum(least, -1.5)[:, None])
            apart = np.flatnonzero(component[firsts] != component[others])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([node[firsts[apart]], node[row]])), pa.array(np.concatenate([node[others[apart]], node[near[row, col]]])),
                 pa.array(np.concatenate([np.zeros(len(apart), np.float32), value[row, col]]), mask=np.arange(len(apart) + len(row)) < len(apart))],
                ["node", "other", "cosine"])
    return search


def _meet_at_pivots(members: DataFrame, threshold: float, work: Workspace) -> DataFrame:
    """What `_searcher` finds among the members of each pivot; crowded pivots are cut into parts that meet pair by pair."""
    crowded = work.save(members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / F.lit(PART_VECTORS)).cast("int").alias("parts"))
                        .filter("parts > 1"), "crowded")
    cut = (members.join(crowded, "pivot", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
           .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))
    order = ["pivot", "i", "j"]
    return work.save(blocks.meet(cut).repartition(*order).sortWithinPartitions(*order)
                     .mapInArrow(_searcher(threshold), "node long, other long, cosine float"), "found")


def _nearest(entries: DataFrame) -> DataFrame:
    """The lists: each vector's nearest neighbours among all entries found so far."""
    near = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (entries.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(near)).filter(F.col("place") <= NEIGHBOURS).drop("place"))


def _known(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """(node, component, least): what each vector's list must be improved on; a list with room takes anything."""
    full = lists.groupBy("node").agg(F.when(F.count(F.lit(1)) >= NEIGHBOURS, F.min("cosine")).alias("least"))
    return nodes.select("node", "component").join(full, "node", "left").withColumn("least", F.coalesce("least", F.lit(-2.0).cast("float")))


def _descend(nodes: DataFrame, start: int, lists: DataFrame, threshold: float, work: Workspace):
    """One start from new hyperplanes and its refinements: the joined pairs found, and the lists."""
    members = _dealt(nodes, start, True).select("pivot", "node", "sketch").join(_known(nodes, lists), "node")
    found = _meet_at_pivots(members, threshold, work)
    joined = [found.filter("cosine is null")]
    sketched = work.save(nodes.select("node", "unit").mapInArrow(_sketcher, "node long, sketch binary"), "sketches")
    for _ in range(REFINEMENTS):
        before, lists = lists, work.save(_nearest(lists.union(found.filter("cosine is not null"))), "lists")
        # Neighbours of a vector meet, in both directions, where its list has changed.
        new = lists.join(before, ["node", "other"], "left_anti").select(F.explode(F.array("node", "other")).alias("pivot")).distinct()
        both = (lists.select(F.col("node").alias("pivot"), F.col("other").alias("node"))
                .union(lists.select("other", "node")).union(nodes.select("node", "node")).distinct())
        members = both.join(new, "pivot", "left_semi").join(_known(nodes, lists).join(sketched, "node"), "node")
        found = _meet_at_pivots(members, threshold, work)
        joined.append(found.filter("cosine is null"))
    lists = work.save(_nearest(lists.union(found.filter("cosine is not null"))), "lists")
    return joined, lists


def _sketcher(batches):
    for batch in batches:
        units = [np.frombuffer(u, np.float64)[None] for u in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_sketches(u)[0] for u in units], pa.binary())], ["node", "sketch"])


def _auditor(sample, threshold: float):
    """Arrow function: for each sampled vector, its links among some vectors and those that the search has joined with it."""
    def audit(batches):
        group, node, component, units = sample.value
        links, joined = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        for batch in batches:
            own_group, own, own_component = (batch.column(c).to_numpy() for c in ("group", "node", "component"))
            for g in np.unique(own_group).tolist():
                mine, theirs = np.flatnonzero(own_group == g), np.flatnonzero(group == g)
                if not len(theirs):
                    continue
                x = _matrix(batch.column("unit").take(pa.array(mine))).astype(np.float32)
                linked = (np.stack([units[k] for k in theirs]) @ x.T >= threshold) & (node[theirs][:, None] != own[mine])
                links[theirs] += linked.sum(axis=1)
                joined[theirs] += (linked & (component[theirs][:, None] == own_component[mine])).sum(axis=1)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some]), pa.array(joined[some])], ["node", "links", "joined"])
    return audit


def audited_recall(nodes: DataFrame, threshold: float) -> float:
    """The share of a vector's links that lie in its component, as a mean over sampled vectors with links.

    The sample grows until it holds AUDITED_LINKED vectors with links, or AUDITED vectors, each compared with all others.
    """
    size = min(1024, AUDITED)
    while True:
        sample = nodes.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(size).select("group", "node", "component", "unit").collect()
        shared = nodes.sparkSession.sparkContext.broadcast((
            *(np.array([r[c] for r in sample], np.int64) for c in ("group", "node", "component")),
            [np.frombuffer(r["unit"], np.float64).astype(np.float32) for r in sample]))
        seen = (nodes.select("group", "node", "component", "unit").mapInArrow(_auditor(shared, threshold), "node long, links long, joined long")
                .groupBy("node").agg((F.sum("joined") / F.sum("links")).alias("recall")).agg(F.count("recall"), F.avg("recall")).first())
        if seen[0] >= AUDITED_LINKED or len(sample) < size or size >= AUDITED:
            return 1.0 if seen[1] is None else seen[1]
        size = min(4 * size, AUDITED)


def _joined_groups(nodes: DataFrame, threshold: float, target_recall: float, work: Workspace) -> DataFrame:
    """(node, component) of all vectors that the search has joined with another."""
    spark = nodes.sparkSession
    plan = work.save(_search_plan(nodes, threshold, START_RECALL), "plan")
    searched = nodes.join(plan, "group", "left").select(
        "group", "node", "unit", F.coalesce("bits", F.lit(0)).alias("bits"), F.coalesce("rounds", F.lit(1)).alias("rounds"))
    placed = work.save(searched.withColumn("component", F.col("node")), "placed")
    lists = spark.createDataFrame([], "node long, other long, cosine float")
    links, recall = None, 0.0
    for start in range(1, MOST_STARTS + 1):
        joined, lists = _descend(placed, start, lists, threshold - MARGIN, work)
        for part in joined:
            links = part if links is None else links.union(part)
        groups = work.save(connected_components(links, "node", "other"), "groups")
        placed = work.save(searched.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
        recall = audited_recall(placed, threshold)
        if recall >= target_recall:
            return groups
        # Joined vectors leave the lists, which makes room for others.
        own, theirs = placed.select("node", "component"), placed.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        lists = work.save(lists.join(own, "node").join(theirs, "other").filter("component != theirs").select("node", "other", "cosine"), "lists")
    raise RuntimeError(f"the search found {recall:.3f} of the links after {MOST_STARTS} starts, short of {target_recall}")


def _comparer(threshold: float):
    """Arrow function over the block pairs of groups of joined vectors: link counts and joining links."""
    def compare(batches):
        for run in blocks.runs(batches, ["component", "i", "j"]):
            node, at = np.unique(run.column("node").to_numpy(), return_index=True)
            if len(node) < 2:
                continue
            x = np.frombuffer(b"".join(run.column("unit").take(pa.array(at)).to_pylist()), np.float64).reshape(len(node), -1)
            copies, part = run.column("copies").to_numpy()[at], run.column("part").to_numpy()[at]
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if run.column("i")[0].as_py() != run.column("j")[0].as_py():
                linked &= part[:, None] != part
            links = linked @ copies
            rows, cols = np.nonzero(np.triu(linked))
            joined = blocks.join_forest(rows, cols, len(node))
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([node[some], node[rows[joined]]])),
                 pa.array(np.concatenate([np.zeros(len(some), np.int64), node[cols[joined]]]),
                          mask=np.arange(len(some) + len(joined)) < len(some)),
                 pa.array(np.concatenate([links[some], np.zeros(len(joined), np.int64)]).astype(np.int64))], ["a", "b", "links"])
    return compare


def cosine_join(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                threshold: float = 0.93, target_recall: float = 0.99) -> DataFrame:
    """Links vectors of equal label whose cosine, in double precision, is at least `threshold`.

    Returns one row per row of vectors: `id_col`, class_id (smallest id reachable by links),
    n_links (other vectors linked directly) and kept (whether it is its class's representative).
    No pair below the threshold is linked. The search goes on until an audit has found `target_recall` of the links of
    sampled vectors, and raises an error if it never does.

    A vector that is null, zero or holds a null or non-finite component, and one whose label or
    id is null, links with nothing. Vectors of different length never link. Equal vectors count
    as one node with copies, so a large group of copies costs no more than one; rows that
    repeat an id count as copies too. Other columns are ignored, and no rows give no rows.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "vector-join")
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    rows = work.save(source.mapInArrow(_normaliser, "id long, label string, unit binary").withColumn(
        "node", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit"))), "units")
    nodes = work.save(rows.filter("node is not null and id is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first(F.xxhash64("label", F.length("unit"))).alias("group"),
        F.first("unit").alias("unit")), "nodes")
    groups = _joined_groups(nodes, threshold, target_recall, work)
    members = blocks.with_parts(groups.join(nodes, "node"), "component", "node", F.lit(1), PART_VECTORS)
    pairs = ["component", "i", "j"]
    compared = work.save(blocks.meet(members).repartition(*pairs).sortWithinPartitions(*pairs)
                         .mapInArrow(_comparer(threshold), "a long, b long, links long"), "compared")
    return linked_classes(rows, nodes, compared).withColumnRenamed("id", id_col)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links of cosine 0.93 or more within its label, and the component they join it to."""
    return cosine_join(input_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"), "kept")
