"""Finding short test items inside long documents, by size-partitioned MinHash containment search.

Items are partitioned by their number of shingles, rounded up to a power of two.
For the partition of size u, a document is seen as overlapping windows of 2u
shingles, so every passage as long as such an item lies whole in one window, and
an item contained there has a Jaccard similarity with the window that is bounded
from below. A window and an item that agree in any of their minimum hashes are
then verified by exact containment of the item's shingles in the document. Items
too short to miss a shingle are looked up by one of them, and items shorter than a
shingle as a whole.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import words
from retailflow.llm.storage import input_table

HASHES = 48
#: Text bytes of the items that are searched for in one pass over the documents.
ITEM_BYTES = 16 << 20


class ItemIndex:
    """MinHash values of a bounded block of items, by size partition."""

    def __init__(self, ids, texts, threshold: float, shingle_words: int):
        self.threshold, self.shingle_words = threshold, shingle_words
        self.minhash = words.MinHash(HASHES, seed=11)
        hashes, bounds = words.word_hashes(pa.array(texts, pa.string()), words.PLAIN)
        shingles, ends = words.shingle_hashes(hashes, bounds, shingle_words)
        self.phrases = self._short_items(ids, hashes, bounds)
        long_enough = np.flatnonzero(np.diff(bounds) >= shingle_words)
        self.ids = [ids[k] for k in long_enough]
        self.sets = [np.unique(shingles[ends[k]: ends[k + 1]]) for k in long_enough]
        sizes = np.array([len(s) for s in self.sets], np.int64)
        # An item of which no shingle may be missing is looked up by one of them, exactly.
        whole = np.flatnonzero(np.ceil(threshold * sizes) == sizes)
        firsts = np.array([self.sets[k][0] for k in whole], np.uint64)
        order = np.argsort(firsts, kind="stable")
        self.exact = firsts[order], whole[order]
        levels = np.maximum(3, np.ceil(np.log2(np.maximum([ends[k + 1] - ends[k] for k in long_enough], 1)))).astype(int)
        levels[whole] = 0
        self.levels = {}
        for level in np.unique(levels[levels > 0]).tolist():
            at = np.flatnonzero(levels == level)
            sets = [self.sets[k] for k in at]
            starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
            signs = self.minhash.of_runs(np.concatenate(sets), starts)
            bands = []
            for j in range(HASHES):
                order = np.argsort(signs[:, j], kind="stable")
                seen = np.zeros(1 << 16, bool)
                seen[signs[:, j] & 0xFFFF] = True
                bands.append((seen, signs[order, j], at[order]))
            self.levels[1 << level] = bands

    def _short_items(self, ids, hashes, bounds):
        """Items with fewer words than a shingle, by their number of words: sorted phrase hashes and ids."""
        sizes, phrases = np.diff(bounds), {}
        for size in range(1, self.shingle_words):
            own = np.flatnonzero(sizes == size)
            if len(own):
                runs, ends = words.shingle_hashes(hashes, bounds, size)
                found = runs[ends[own]]
                order = np.argsort(found, kind="stable")
                phrases[size] = found[order], [ids[k] for k in own[order]]
        return phrases

    @staticmethod
    def _matches(wanted, values):
        """(position in values, position in wanted) of all equal pairs; wanted is sorted."""
        low, high = np.searchsorted(wanted, values), np.searchsorted(wanted, values, side="right")
        return [(at, k) for at in np.flatnonzero(high > low).tolist() for k in range(low[at], high[at])]

    def _contained_phrases(self, hashes, bounds):
        """(text row, item, 1.0, first word) for every short item that stands in a text word for word."""
        sizes = np.diff(bounds)
        for size, (wanted, ids) in self.phrases.items():
            runs, ends = words.shingle_hashes(hashes, bounds, size)
            first = {}
            for at, k in self._matches(wanted, runs):
                row = int(np.searchsorted(ends, at, side="right")) - 1
                if sizes[row] >= size:
                    first.setdefault((row, k), at - int(ends[row]))
            yield from ((row, ids[k], 1.0, word) for (row, k), word in first.items())

    def search(self, texts: pa.Array):
        """(text row, item, share of its shingles found, first word) for every item contained in a text."""
        hashes, bounds = words.word_hashes(texts, words.PLAIN)
        shingles, ends = words.shingle_hashes(hashes, bounds, self.shingle_words)
        counts = np.diff(ends)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        layout = {}
        for span in self.levels:
            blocks = -(-counts // span)
            first = np.concatenate([[0], np.cumsum(blocks)])
            row = np.repeat(np.arange(len(counts)), blocks)
            starts = ends[row] + (np.arange(first[-1]) - first[row]) * span
            layout[span] = starts, row
        firsts, whole = self.exact
        pairs = {(int(np.searchsorted(ends, at, side="right")) - 1, int(whole[k])) for at, k in self._matches(firsts, shingles)}
        for j in range(HASHES if len(shingles) else 0):
            values = short * self.minhash.factors[j] + self.minhash.shifts[j]
            for span, bands in self.levels.items():
                starts, row = layout[span]
                seen, sorted_values, items = bands[j]
                least = np.minimum.reduceat(values, starts)
                windows = least.copy()
                same = row[1:] == row[:-1]
                windows[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                for w in np.flatnonzero(seen[windows & 0xFFFF]).tolist():
                    a, b = np.searchsorted(sorted_values, windows[w]), np.searchsorted(sorted_values, windows[w], "right")
                    pairs.update((int(row[w]), int(k)) for k in items[a:b])
        found = list(self._contained_phrases(hashes, bounds))
        for row, item in sorted(pairs):
            own = shingles[ends[row]: ends[row + 1]]
            at = np.flatnonzero(np.isin(own, self.sets[item]))
            share = len(np.unique(own[at])) / len(self.sets[item])
            if share >= self.threshold:
                found.append((row, self.ids[item], share, int(at[0])))
        return found


def _indexes(items: DataFrame, id_col: str, text_col: str, threshold: float, shingle_words: int):
    """Item indexes of bounded size that together hold all items."""
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // ITEM_BYTES) or 1
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k).collect()
        yield ItemIndex([r["id"] for r in rows], [r["text"] for r in rows], threshold, shingle_words)


def _finder(index):
    def find(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column(0)):
                hits = index.value.search(texts)
                ids = batch.column(1).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([h[0] for h in hits], pa.int64())), pa.array([h[1] for h in hits], pa.int64()),
                     pa.array([h[2] for h in hits], pa.float64()), pa.array([h[3] for h in hits], pa.int64())],
                    ["id", "item", "containment", "first_word"])
    return find


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8,
                    shingle_words: int = 5) -> DataFrame:
    """Every document that holds at least `threshold` of an item's distinct word shingles.

    Returns `id_col`, `item_id`, containment (share found) and first_word (position
    of the first shared shingle). Words are runs of ASCII letters, digits and any
    non-ASCII characters, A-Z in lower case. Items of fewer than `shingle_words` words have
    no shingle and must stand in the document word for word. Null or empty texts contain nothing and
    match nothing, documents without an id are reported with a null id, and
    repeated rows are reported once each; other columns are ignored.

    Documents are read once per block of `ITEM_BYTES` of item texts and are never
    shuffled; only such a block reaches every task.
    """
    source = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    found = None
    for index in _indexes(items, item_id, item_text, threshold, shingle_words):
        part = source.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(index)),
                                 "id long, item long, containment double, first_word long")
        found = part if found is None else found.union(part)
    return found.toDF(id_col, item_id, "containment", "first_word")


def without_contained_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                            item_text: str = "text", threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The rows of docs, all columns as they are, whose text contains no item (see `contained_items`)."""
    for index in _indexes(items, item_id, item_text, threshold, shingle_words):
        docs = docs.mapInArrow(_cleaner(docs.sparkSession.sparkContext.broadcast(index), text_col), docs.schema)
    return docs


def _cleaner(index, text_col: str):
    def clean(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column(text_col)):
                clean = np.ones(len(texts), bool)
                clean[[hit[0] for hit in index.value.search(texts)]] = False
                yield batch.slice(first, len(texts)).filter(pa.array(clean))
    return clean


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: five-word shingles, containment 0.8 or more."""
    return contained_items(input_table(spark, data_dir, "documents"), input_table(spark, data_dir, "benchmark"))
