"""Finds stretches of words that repeat with a period, by minimizers at several scales.

A run is a stretch of words in which words one period apart are equal, over at least four periods and six words.
Short periods are found by comparing all words with those a fixed lag behind. For longer ones, every scale hashes
groups of words about as long as the periods it looks for and keeps the smallest hash of each window. Inside a run the
windows repeat, so equal minima lie exactly one period apart; each such pair is a seed that is compared word by word in
both directions. The cost of a text grows with its length times the number of scales, whatever it repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import mix, slices

#: A run has at least this many periods, and this many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Periods up to this one are found by direct comparison at each lag; a power of two.
DIRECT_LAGS = 8

RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def split_words(texts: pa.Array):
    """The words of all texts between ASCII white space, and the number of the text each belongs to."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, text = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), text[full.to_numpy(zero_copy_only=False)]


def _stretch(codes: np.ndarray, at: int, lag: int):
    """The widest (start, end) around `at` in which every code equals the one `lag` behind it."""
    ends = []
    for step in (-1, 1):
        edge, size = at, 64
        while True:
            a, b = (edge, edge + size) if step > 0 else (max(0, edge - size), edge)
            differ = np.flatnonzero(codes[a:b][: len(codes) - lag - a] != codes[a + lag: b + lag])
            if len(differ):
                ends.append(a + int(differ[0]) if step > 0 else a + int(differ[-1]) + 1)
                break
            edge, size = b if step > 0 else a, 2 * size
    return ends


def _short_periods(codes: np.ndarray):
    """(start, end, period) of the runs whose period is a direct lag."""
    for lag in range(1, DIRECT_LAGS + 1):
        differ = np.flatnonzero(codes[lag:] != codes[:-lag])
        long = np.flatnonzero(np.diff(differ) > max(LEAST_WORDS - lag, (LEAST_PERIODS - 1) * lag))
        for k in long.tolist():
            yield int(differ[k]) + 1, int(differ[k + 1]) + lag, lag


def _seeds(codes: np.ndarray, text: np.ndarray, sizes: np.ndarray):
    """(lag, position) of equal minimizers with no equal one between them, at every scale above the direct lags.

    The scale of groups of k words serves periods from k / 2 + 1 to k, with windows of k / 2 groups: two windows one
    period apart then lie inside any run of four periods.
    """
    place = np.arange(len(codes))
    hashes, group = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    while group <= DIRECT_LAGS or len(codes):
        behind = np.concatenate([hashes[group:], place[:group].astype(np.uint64)])
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + behind)
        group *= 2
        if group <= DIRECT_LAGS:
            continue
        # Texts too short for four of this scale's periods drop out.
        own = sizes[text] >= LEAST_PERIODS * (group // 2 + 1)
        codes, text, place, hashes = codes[own], text[own], place[own], hashes[own]
        low = np.uint64((1 << len(codes).bit_length()) - 1)
        least, width = (hashes & ~low) | np.arange(len(codes), dtype=np.uint64), 1
        while width < group // 2:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        picked = (least & low).astype(np.int64)
        picked = picked[np.diff(picked, prepend=-1) > 0]
        picked = picked[np.argsort(hashes[picked], kind="stable")]
        lags = np.diff(place[picked])
        seed = (np.diff(hashes[picked]) == 0) & (lags > group // 2) & (lags <= group)
        yield from zip(lags[seed].tolist(), place[picked[:-1][seed]].tolist())


def runs_of(codes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of texts given as word codes, by text, start and period."""
    sizes = np.bincount(text, minlength=n_texts + 1)
    firsts = np.cumsum(sizes + 1) - sizes
    # A code of its own before and behind every text keeps runs inside their text.
    spaced = -1 - np.arange(len(codes) + n_texts + 1)
    spaced[np.arange(len(codes)) + text + 1] = codes
    owner = np.repeat(np.arange(n_texts + 1), sizes + 1)
    found = list(_short_periods(spaced))
    last, end = 0, 0
    for lag, at in sorted(set(_seeds(spaced, owner, sizes))):
        if lag == last and at < end:
            continue
        start, end = _stretch(spaced, at, lag)
        last = lag
        if end - start >= (LEAST_PERIODS - 1) * lag:
            found.append((start, end + lag, lag))
    # A stretch repeats at multiples of its period as well; the smallest counts.
    smallest = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    rows = np.array(sorted((start, period, end) for (start, end), period in smallest.items()), np.int64).reshape(-1, 3)
    own = np.searchsorted(firsts, rows[:, 0], side="right") - 1
    return np.column_stack([own, rows[:, 0] - firsts[own], rows[:, 2] - rows[:, 0], rows[:, 1]])


def _finder(batches):
    """Arrow function: (id, text) to the id, its number of words, its runs and its text without their repeats."""
    for batch in batches:
        for first, texts in slices(batch.column(1)):
            words, text = split_words(texts)
            found = runs_of(words.dictionary_encode().indices.to_numpy(), text, len(texts))
            sizes = np.bincount(text, minlength=len(texts))
            begins = np.concatenate([[0], np.cumsum(sizes)])
            start = begins[found[:, 0]] + found[:, 1]
            inside = np.zeros(len(words) + 1, np.int64)
            np.add.at(inside, start + found[:, 3], 1)
            np.add.at(inside, start + found[:, 2], -1)
            kept = np.cumsum(inside)[:-1] == 0
            bounds = np.concatenate([[0], np.cumsum(kept)])[begins]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), words.filter(pa.array(kept))), " ")
            ends = np.searchsorted(found[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(ends, runs),
                 collapsed.cast(pa.string())], ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, n_words, runs and collapsed.

    runs lists every run of the whole text (start and length in words, smallest period) by start, then period.
    collapsed is the text with one space between words and without the words that only repeat a run's first period.
    A null or empty text has no words, no runs and an empty collapsed text. Rows are independent, so repeated or null
    ids do no harm; other columns are ignored, and no rows give no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_finder, f"id {kind}, n_words bigint, runs {RUN_TYPE}, collapsed string").withColumnRenamed("id", id_col)


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: the number of its runs, its longest one, and SHA-256 digests of all runs and of the collapsed text.

    The longest run is the one with most words (ties: smallest start, then smallest period), null without runs.
    runs_sha256 covers a line `start,length,period` for each run, collapsed_sha256 the collapsed text.
    """
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
