"""Jaccard similarity join of documents on word shingles, by a MinHash LSH forest.

Every document's shingle set gets a MinHash signature, cut into one key per tree.
All keys are sorted, as in a prefix trie: neighbours in that order share the
longest prefixes. Neighbours that agree on a prefix of the working depth tie
their documents into a candidate group, and all members of a group are compared
exactly. The working depth starts at whole keys and shortens until it finds the
target share of the links of a sample, whose documents are compared with all others.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import blocks, words
from retailflow.llm.components import connected_components, linked_classes
from retailflow.llm.storage import Workspace, input_table

#: Shingles that one part of a candidate group may hold, and what each document counts on top.
PART_SHINGLES, DOCUMENT_COST = 1_000_000, 250

#: Documents whose links are all looked up to choose the prefix length, and the most shingles that one of them may have.
AUDITED, AUDITED_SHINGLES = 500, 2000
#: With fewer linked documents than this in the sample, the prefix length follows from the threshold alone.
ENOUGH_LINKED = 30


def _trie_values(signatures: np.ndarray) -> np.ndarray:
    """Two bytes of each minimum hash, in the byte order in which they sort."""
    return (signatures * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(">u2")


def _signer(trees: int, depth: int, shingle_words: int):
    """Arrow function: (id, text) to (id, node, shingles, trie): the set's fingerprint, size and tree keys."""
    def sign(batches):
        minhash = words.MinHash(trees * depth)
        for batch in batches:
            ids = batch.column(0)
            for first, texts in words.slices(batch.column(1)):
                hashes, bounds = words.word_hashes(texts)
                shingles, ends = words.shingle_hashes(hashes, bounds, shingle_words)
                counts = np.diff(ends)
                full = np.flatnonzero(counts)
                signs = minhash.of_runs(shingles, ends[:-1][full])
                tries = np.full(len(texts), None, object)
                tries[full] = [row.tobytes() for row in _trie_values(signs)]
                node = np.zeros(len(texts), np.int64)
                if len(full):
                    node[full] = np.add.reduceat(shingles, ends[:-1][full]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(node, mask=counts == 0),
                     pa.array(counts), pa.array(tries, pa.binary())],
                    ["id", "node", "shingles", "trie"])
    return sign


def _neighbours(batches):
    """Links of consecutive keys of one tree with their common prefix; the first and last key come back unlinked."""
    first = last = None
    for batch in batches:
        tree, key, node = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()
        a, b, shared = [], [], []
        for row in zip(tree, key, node):
            if last is not None and last[0] == row[0] and last[2] != row[2]:
                x, y, n = last[1], row[1], 0
                while n < len(x) and x[n: n + 2] == y[n: n + 2]:
                    n += 2
                if n:
                    a.append(last[2])
                    b.append(row[2])
                    shared.append(n // 2)
            first = first or row
            last = row
        yield _links(a, b, shared)
    if first is not None:
        yield _links([first[2], last[2]], [None, None], [0, 0], [first[0], last[0]], [first[1], last[1]])


def _links(a, b, shared, tree=None, key=None):
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(shared, pa.int32()),
         pa.array(tree or [None] * len(a), pa.int32()), pa.array(key or [None] * len(a), pa.binary())],
        ["a", "b", "shared", "tree", "key"])


def _forest_links(classes: DataFrame, trees: int, depth: int, work: Workspace) -> DataFrame:
    """(a, b, shared): neighbours in the sorted trees and the length of their common prefix."""
    width = 2 * depth
    keys = (classes.select("node", "trie", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
            .select("tree", F.expr(f"substring(trie, tree * {width} + 1, {width})").alias("key"), "node"))
    schema = "a long, b long, shared int, tree int, key binary"
    order = ["tree", "key", "node"]
    found = work.save(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, schema), "forest")
    # Two keys of each partition are left to link across partitions.
    edge = found.filter("b is null").select("tree", "key", F.col("a").alias("node")).distinct()
    across = edge.repartition(1).sortWithinPartitions(*order).mapInArrow(_neighbours, schema)
    return found.union(across).filter("b is not null").select("a", "b", "shared")


def _shingler(shingle_words: int):
    """Arrow function: replaces the text in the last column by its set of shingles, for rows whose text is the node's."""
    def cut(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column("text")):
                hashes, bounds = words.word_hashes(texts)
                shingles, ends = words.shingle_hashes(hashes, bounds, shingle_words)
                part = batch.slice(first, len(texts))
                node = part.column("node").to_pylist()
                sets, kept = [], []
                for row in range(len(texts)):
                    own = shingles[ends[row]: ends[row + 1]]
                    if len(own) and int(own.sum(dtype=np.uint64).view(np.int64)) == node[row]:
                        kept.append(row)
                        sets.append(np.unique(own).tobytes())
                part = part.select([c for c in part.schema.names if c != "text"]).take(pa.array(kept, pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sets, pa.binary())], [*part.schema.names, "set"])
    return cut


def _auditor(shared, trees: int, depth: int, shingle_words: int, threshold: float):
    """Arrow function over texts: (audited, prefix, links), the links of audited documents by the longest prefix shared in a tree.

    Only the weaker half of the similarities from the threshold up counts, as closer texts are found sooner.
    """
    def audit(batches):
        nodes, tries, sizes, vocabulary, starts, owners = shared.value
        minhash, found = words.MinHash(trees * depth), np.zeros((len(nodes), depth + 1), np.int64)
        for batch in batches:
            for _, texts in words.slices(batch.column(0)):
                shingles, ends = words.shingle_hashes(*words.word_hashes(texts), shingle_words)
                at = np.minimum(np.searchsorted(vocabulary, shingles), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[at] == shingles)
                for row in np.unique(np.searchsorted(ends, hits, side="right") - 1).tolist():
                    text = shingles[ends[row]: ends[row + 1]]
                    met = np.unique(at[hits[slice(*np.searchsorted(hits, ends[row: row + 2]))]])
                    common = np.bincount(np.concatenate([owners[starts[k]: starts[k + 1]] for k in met.tolist()]), minlength=len(nodes))
                    same = common / (len(np.unique(text)) + sizes - common)
                    linked = np.flatnonzero((same >= threshold) & (same < (1 + threshold) / 2) & (nodes != text.sum().view(np.int64)))
                    if len(linked):
                        agree = tries[linked] == _trie_values(minhash.of_runs(text, np.zeros(1, np.int64)))
                        prefix = np.cumprod(agree.reshape(len(linked), trees, depth), axis=2).sum(axis=2).max(axis=1)
                        np.add.at(found, (linked, prefix), 1)
        audited, prefix = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(audited), pa.array(prefix), pa.array(found[audited, prefix])],
                                         ["audited", "prefix", "links"])
    return audit


def prefix_recall(source: DataFrame, classes: DataFrame, forest: DataFrame, trees: int, depth: int, shingle_words: int,
                  threshold: float) -> tuple:
    """How many audited documents have links, and the mean share of their links found by each prefix length from 0 to depth.

    Audited are AUDITED documents that share at least a short prefix with another one, chosen by hash; each weighs
    the same, however many links it has.
    """
    near = forest.filter("shared >= 2").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = (classes.filter(F.col("shingles") <= AUDITED_SHINGLES).join(near, "node", "left_semi")
              .orderBy(F.xxhash64("node"), "node").limit(AUDITED))
    sample = (chosen.join(source, chosen.first_id == source.id).select("node", "trie", "text")
              .mapInArrow(_shingler(shingle_words), "node long, trie binary, set binary").dropDuplicates(["node"]).toArrow())
    if not sample.num_rows:
        return 0, np.ones(depth + 1)
    sets = [np.frombuffer(s, np.uint64) for s in sample.column("set").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    vocabulary, starts = np.unique(shingles[order], return_index=True)
    tries = np.frombuffer(b"".join(sample.column("trie").to_pylist()), ">u2").reshape(len(sets), -1)
    shared = source.sparkSession.sparkContext.broadcast(
        (sample.column("node").to_numpy(), tries, sizes, vocabulary, np.append(starts, len(shingles)), owners[order]))
    links = (source.select("text").mapInArrow(_auditor(shared, trees, depth, shingle_words, threshold),
                                              "audited long, prefix long, links long")
             .groupBy("audited", "prefix").agg(F.sum("links").alias("links")).toArrow())
    found = np.zeros((len(sets), depth + 1))
    found[links.column("audited").to_numpy(), links.column("prefix").to_numpy()] = links.column("links").to_numpy()
    found = found[found.sum(axis=1) > 0]
    longer = found[:, ::-1].cumsum(axis=1)[:, ::-1]
    return len(found), (longer / longer[:, :1]).mean(axis=0) if len(found) else np.ones(depth + 1)


def _prefix_length(audit: tuple, trees: int, threshold: float, target_recall: float) -> int:
    """The longest prefix that finds the target share of links: in the audit or, if that saw few, at the threshold by chance."""
    linked, recall = audit
    if linked < ENOUGH_LINKED:
        recall = 1 - (1 - threshold ** np.arange(len(recall))) ** trees
    used = len(recall) - 1
    while used > 1 and recall[used] < target_recall:
        used -= 1
    return used


def _comparer(threshold: float):
    """Arrow function over the block pairs of candidate groups: link counts and joining links."""
    def compare(batches):
        for run in blocks.runs(batches, ["component", "i", "j"]):
            nodes, at = np.unique(run.column("node").to_numpy(), return_index=True)
            if len(nodes) < 2:
                continue
            sets = [np.frombuffer(run.column("set")[k].as_py(), np.uint64) for k in at.tolist()]
            sizes = np.array([len(s) for s in sets])
            order = np.argsort(sizes, kind="stable")
            nodes, at, sizes, sets = nodes[order], at[order], sizes[order], [sets[k] for k in order]
            copies, part = run.column("copies").to_numpy()[at], run.column("part").to_numpy()[at]
            crossing = run.column("i")[0].as_py() != run.column("j")[0].as_py()
            vocabulary, ids = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            marked = np.zeros(len(vocabulary), np.int32)
            links, rows, cols = np.zeros(len(nodes), np.int64), [], []
            for r in range(len(nodes) - 1):
                last = int(np.searchsorted(sizes, sizes[r] / threshold + 1e-9, side="right"))
                if last <= r + 1:
                    continue
                marked[ids[starts[r]: starts[r + 1]]] = 1
                shared = np.add.reduceat(marked[ids[starts[r + 1]: starts[last]]], starts[r + 1: last] - starts[r + 1])
                marked[ids[starts[r]: starts[r + 1]]] = 0
                same = shared / (sizes[r] + sizes[r + 1: last] - shared)
                linked = same >= threshold
                if crossing:
                    linked &= part[r + 1: last] != part[r]
                hit = np.flatnonzero(linked)
                if len(hit):
                    links[r] += copies[hit + r + 1].sum()
                    links[hit + r + 1] += copies[r]
                    rows.append(np.full(len(hit), r))
                    cols.append(hit + r + 1)
            if not rows:
                continue
            rows, cols = np.concatenate(rows), np.concatenate(cols)
            joined = blocks.join_forest(rows, cols, len(nodes))
            some = np.flatnonzero(links)
            n, m = len(some), len(joined)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([nodes[some], nodes[rows[joined]]])),
                 pa.array(np.concatenate([np.zeros(n, np.int64), nodes[cols[joined]]]), mask=np.arange(n + m) < n),
                 pa.array(np.concatenate([links[some], np.zeros(m, np.int64)]))], ["a", "b", "links"])
    return compare


def jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                 shingle_words: int = 5, trees: int = 16, depth: int = 8, target_recall: float = 0.99) -> DataFrame:
    """Links documents whose sets of word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per row of docs: `id_col`, class_id (smallest id reachable by
    links), n_links (other documents linked directly, copies included) and kept
    (whether it is its class's representative). Words stand between ASCII white
    space, letters A-Z in lower case; a text of fewer than `shingle_words` words
    is one shingle.

    Documents with equal shingles form one node, so a group of copies is compared
    once. Large candidate groups are cut into parts that meet pair by pair; only
    counts and joining links leave a task, never all pairs of a group.

    The trees' prefixes are as long as finds `target_recall` of the links that a
    sample of documents has among all others; see prefix_recall.

    A text that is null or has no word links with nothing. A row without an id has
    a null class and is kept. Rows that repeat an id and text count as copies;
    other columns are ignored, and no rows give no rows.
    """
    work = Workspace(docs.sparkSession, "text-join")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = work.save(source.mapInArrow(_signer(trees, depth, shingle_words),
                                         "id long, node long, shingles long, trie binary"), "signed")
    classes = work.save(signed.filter("node is not null and id is not null").groupBy("node")
                        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                             F.max("shingles").alias("shingles"), F.first("trie").alias("trie")), "classes")
    forest = work.save(_forest_links(classes, trees, depth, work), "forest-links")
    audit = prefix_recall(source, classes, forest, trees, depth, shingle_words, threshold)
    used = _prefix_length(audit, trees, threshold, target_recall)
    groups = connected_components(forest.filter(F.col("shared") >= used))
    members = blocks.with_parts(
        groups.join(classes.select("node", "first_id", "copies", "shingles"), "node"), "component", "node",
        F.col("shingles") + DOCUMENT_COST, PART_SHINGLES).drop("shingles")
    sets = members.join(source, members.first_id == source.id).select(
        "component", "node", "copies", "parts", "part", "text").mapInArrow(
        _shingler(shingle_words), "component long, node long, copies long, parts int, part int, set binary")
    pairs = ["component", "i", "j"]
    compared = work.save(
        blocks.meet(sets).repartition(*pairs).sortWithinPartitions(*pairs)
        .mapInArrow(_comparer(threshold), "a long, b long, links long"), "compared")
    return linked_classes(signed, classes, compared).withColumnRenamed("id", id_col)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class: five-word shingles, similarity 0.8 or more."""
    return jaccard_join(input_table(spark, data_dir, "documents"))
