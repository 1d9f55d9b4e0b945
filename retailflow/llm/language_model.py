"""Scoring texts with a log-bilinear language model and a unigram baseline.

Spark counts every word over all training texts. A log-bilinear model learns from their word pairs by noise-contrastive
estimation: the next word's log-probability is the product of a vector of the word before and one of the word itself, plus
a bias. Every task trains on its own texts and Spark averages the vectors between rounds. The model covers the most
frequent words, more of them the larger the corpus, the end of a text, and all rarer words as one class, inside which a
word counts by its frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import words
from retailflow.llm.language_id import fold
from retailflow.llm.storage import Workspace, input_table

#: Words whose counts every task knows; counts of rarer ones are joined.
KNOWN_WORDS = 200_000
#: The model has vectors for so many words times the square root of the training tokens, of the known words.
WORDS_PER_ROOT = 4
#: Numbers in a vector, pairs in a training step, and noise words that a step shares.
WIDTH, STEP_PAIRS, NOISE = 24, 4096, 128
#: Squared gradients that every word starts with, so that a word met a few times keeps close to its frequency.
CAUTION = 10
#: Rounds, each over a share of the texts, and pairs that are learned from at least, by repeating a small corpus.
ROUNDS, LEAST_PAIRS = 2, 4_000_000
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
END = b""
#: Classes of the model: rare words, the end of a text, then the frequent words.
RARE, STOP = 0, 1


def tokens_of(texts: pa.Array):
    """All tokens of some texts as one Arrow array, an end after each text, and how many each text has."""
    data, bounds = words.flat_bytes(texts)
    starts, ends = words.word_spans(data, bounds)
    lengths = np.diff(np.searchsorted(starts, bounds)) + 1
    sizes = np.zeros(len(starts) + len(texts) + 1, np.int32)
    is_word = np.ones(len(sizes), bool)
    is_word[0] = is_word[np.cumsum(lengths)] = False
    sizes[is_word] = ends - starts
    letters = words.LOWER[data[words.SPACED[data]]]
    offsets = np.cumsum(sizes, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), lengths


def _places(tokens: pa.Array, vocabulary: pa.Array, missing: int) -> np.ndarray:
    """Where each token stands in the vocabulary."""
    return pc.fill_null(pc.index_in(tokens, value_set=vocabulary), missing).to_numpy().astype(np.int64)


def _counter(batches):
    """Words and their counts, one row per word each time HELD_WORDS are held."""
    def merged():
        return pa.Table.from_batches(held, schema).group_by("token").aggregate([("n", "sum")]).rename_columns(["token", "n"]).to_batches()

    schema, held = pa.schema([("token", pa.binary()), ("n", pa.int64())]), []
    for batch in batches:
        for _, texts in words.slices(batch.column(0)):
            held.append(pa.RecordBatch.from_arrays(tokens_of(texts)[0].value_counts().flatten(), schema=schema))
            if sum(part.num_rows for part in held) > 2 * HELD_WORDS:
                held = merged()
                if sum(part.num_rows for part in held) > HELD_WORDS:
                    yield from held
                    held = []
    yield from merged()


@dataclass
class Bilinear:
    """Vectors of the word before and of the next word, biases, and (once normalised) the log of each word's total."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    #: Squared gradients that each word's vectors and bias have seen; the more, the smaller their next steps.
    seen: np.ndarray
    total: np.ndarray = None

    @staticmethod
    def untrained(frequency: np.ndarray, seed: int = 5):
        """A model that gives every next word its frequency, but for the noise from which the vectors start."""
        rng = np.random.default_rng(seed)
        context, target = (rng.normal(0, 0.1, (len(frequency), WIDTH)).astype(np.float32) for _ in range(2))
        return Bilinear(context, target, np.log(frequency).astype(np.float32), np.full((3, len(frequency)), CAUTION, np.float32))

    def totals(self, before: np.ndarray) -> np.ndarray:
        """The log of the summed scores of all next words, for each word before."""
        out = np.empty(len(before))
        for k in range(0, len(before), 256):
            scores = self.context[before[k: k + 256]] @ self.target.T + self.bias
            most = scores.max(axis=1)
            out[k: k + 256] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1, dtype=np.float64))
        return out

    def log10(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log10-probability of each next word; over all words, the probabilities add up to 1."""
        products = np.einsum("ij,ij->i", self.context.take(before, axis=0), self.target.take(after, axis=0))
        return (products + self.bias[after] - self.total[before]) / np.log(10)

    def learn(self, before, after, noise_log, noisy, rng, rate: float = 0.1) -> None:
        """One step: tells observed next words from NOISE words drawn by frequency."""
        other = np.minimum(np.searchsorted(noisy, rng.random(NOISE)), len(noisy) - 1)
        # A last column of ones lets one product carry the bias, and one sum its gradient.
        c = np.column_stack([self.context.take(before, axis=0), np.ones(len(before), np.float32)])
        t = np.column_stack([self.target.take(after, axis=0), self.bias[after] - noise_log[after]])
        o = np.column_stack([self.target[other], self.bias[other] - noise_log[other]])
        real = 1 / (1 + np.exp(np.einsum("ij,ij->i", c, t)))[:, None]
        false = c @ -o.T
        np.exp(false, out=false)
        false += 1
        np.divide(-1, false, out=false)
        own, change = _sums(before, real * t[:, :-1] + false @ o[:, :-1])
        _move(self.context, self.seen[0], own, change, rate)
        own, change = _sums(np.concatenate([after, other]), np.concatenate([real * c, false.T @ c]))
        _move(self.target, self.seen[1], own, change[:, :-1], rate)
        _move(self.bias[:, None], self.seen[2], own, change[:, -1:], rate)


def _sums(at: np.ndarray, gradient: np.ndarray):
    """The distinct numbers in `at`, and the sum of the gradient's rows for each."""
    order = np.argsort(at, kind="stable")
    ranked = at[order]
    firsts = np.flatnonzero(np.diff(ranked, prepend=-1))
    return ranked[firsts], np.add.reduceat(gradient.take(order, axis=0), firsts, axis=0)


def _move(values: np.ndarray, held: np.ndarray, own: np.ndarray, change: np.ndarray, rate: float) -> None:
    """Moves the rows `own` of values along their change, the less the more they have moved before."""
    held[own] += np.einsum("ij,ij->i", change, change) / change.shape[1]
    values[own] += change * (rate / np.sqrt(held[own]))[:, None]


def _trainer(shared, passes: int):
    """Arrow function over texts: how far a task has moved the vectors of each word, and how often it met the word.

    Moves travel in half precision, and squared gradients as their roots, which fit into it.
    """
    def train(batches):
        vocabulary, start, frequency = shared.value
        model = Bilinear(*(values.copy() for values in (start.context, start.target, start.bias, start.seen)))
        noise_log, noisy = np.log(NOISE * frequency).astype(np.float32), np.cumsum(frequency)
        met, rng = np.zeros(len(frequency), np.int64), np.random.default_rng(3)
        for batch in batches:
            for _, texts in words.slices(batch.column(0)):
                own = _places(tokens_of(texts)[0], vocabulary, RARE - STOP) + STOP
                before = np.concatenate([[STOP], own[:-1]])
                met += passes * (np.bincount(own, minlength=len(met)) + np.bincount(before, minlength=len(met)))
                for _ in range(passes):
                    order = rng.permutation(len(own))
                    for k in range(0, len(own), STEP_PAIRS):
                        step = order[k: k + STEP_PAIRS]
                        model.learn(before[step], own[step], noise_log, noisy, rng)
        some = np.flatnonzero(met)
        values = np.concatenate([model.context - start.context, model.target - start.target, (model.bias - start.bias)[:, None],
                                 np.sqrt(model.seen - start.seen).T], axis=1)[some].astype(np.float16)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(met[some]), pa.array([v.tobytes() for v in values], pa.binary())],
                                         ["word", "met", "vectors"])
    return train


def _averager(size: int):
    """Arrow function over the moves of some words in all tasks: one move for each word.

    It is the mean, weighed by how often each task met the word: moves from one start repeat each other, and their sum would
    go too far. What the tasks have seen is averaged alike, so that the next round can still move.
    """
    def average(batches):
        total, met = np.zeros((size, 2 * WIDTH + 4)), np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                at, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float16).reshape(len(at), -1).astype(np.float64)
                values[:, -3:] **= 2
                np.add.at(total, at, values * n[:, None])
                np.add.at(met, at, n)
        some = np.flatnonzero(met)
        total[some] /= met[some, None]
        total[some, -3:] **= 0.5
        moves = total[some].astype(np.float16)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([v.tobytes() for v in moves], pa.binary())], ["word", "vectors"])
    return average


def _totaller(shared):
    def add_up(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.totals(batch.column(0).to_numpy()))], ["word", "total"])
    return add_up


def train_bilinear(texts: DataFrame, classes: dict, frequency: np.ndarray, tokens: int, unseen: float = 1.0) -> Bilinear:
    """The model of a column of texts. `classes` numbers the words from STOP on, in order; frequency has each number's share of the tokens.

    New texts hold rare words more often than those that were learned from, as some are seen for the first time: `unseen`
    says how many times as often.
    """
    spark, model, size = texts.sparkSession, Bilinear.untrained(frequency), len(frequency)
    passes = -(-LEAST_PAIRS // max(tokens, 1)) if tokens else 0
    for k in range(ROUNDS if tokens else 0):
        shared = spark.sparkContext.broadcast((pa.array(list(classes), pa.binary()), model, frequency))
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k)
        # The driver holds the model itself: a few numbers for each of at most KNOWN_WORDS words.
        moves = (part.mapInArrow(_trainer(shared, passes), "word long, met long, vectors binary").repartition("word")
                 .mapInArrow(_averager(size), "word long, vectors binary").toArrow())
        if moves.num_rows:
            at = moves.column("word").to_numpy()
            values = np.frombuffer(b"".join(moves.column("vectors").to_pylist()), np.float16).reshape(len(at), -1).astype(np.float32)
            model.context[at] += values[:, :WIDTH]
            model.target[at] += values[:, WIDTH: 2 * WIDTH]
            model.bias[at] += values[:, -4]
            model.seen[:, at] += values[:, -3:].T ** 2
    model.bias[RARE] += np.log(unseen)
    totals = spark.range(size).mapInArrow(_totaller(spark.sparkContext.broadcast(model)), "word long, total double").toArrow()
    model.total = np.empty(size)
    model.total[totals.column("word").to_numpy()] = totals.column("total").to_numpy()
    return model


def _scorer(shared):
    """Arrow function: (row, id, held_out, text) to sums over known words, and the rare words left to be joined."""
    def score(batches):
        vocabulary, classes, logs, bilinear = shared.value
        unknown = len(logs) - 1
        for batch in batches:
            for first, texts in words.slices(batch.column("text")):
                tokens, lengths = tokens_of(texts)
                known = _places(tokens, vocabulary, unknown)
                own = classes[known]
                starts = np.concatenate([[0], np.cumsum(lengths)])
                model = bilinear.log10(np.concatenate([[STOP], own[:-1]]), own) + np.where(own == RARE, logs[known], 0.0)
                rare = np.flatnonzero(known == unknown)
                offsets = np.searchsorted(rare, starts).astype(np.int32)
                part = batch.slice(first, len(texts)).select(["row", "id", "held_out"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lengths), pa.array(np.diff(offsets).astype(np.int64)),
                     pa.array(np.add.reduceat(logs[known], starts[:-1])), pa.array(np.add.reduceat(model, starts[:-1])),
                     pa.array(np.add.reduceat((own == RARE).astype(np.int64), starts[:-1])),
                     pa.ListArray.from_arrays(pa.array(offsets), tokens.take(pa.array(rare)))],
                    ["row", "id", "held_out", "n_tokens", "n_joined", "base", "model", "n_rare", "rare"])
    return score


def _frequent(counts: DataFrame, most: int) -> list:
    """(word, count) of all words above a frequency that at most `most` words reach, the most frequent first.

    The frequency comes from a count of words per level, so the driver never gets more than these words.
    """
    levels = (counts.groupBy(F.floor(F.log2("n") * 16).alias("level"))
              .agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("kinds")).orderBy(F.desc("level")).collect())
    held, least = 0, None
    for level in levels:
        held += level["kinds"]
        if held > most:
            break
        least = level["least"]
    if least is None:
        return []
    found = counts.filter(F.col("n") >= least).toPandas()
    return sorted(zip(map(bytes, found["token"]), found["n"].tolist()), key=lambda word: (-word[1], word[0]))


def score_texts(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every text under a unigram and a log-bilinear model learned from the rows where `training` holds.

    Returns `id_col`, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score and
    score. Tokens are words between ASCII white space, letters A-Z in lower case, and one end per text. The
    baseline gives a token that occurs c times among the N training tokens of V kinds (c + 1) / (N + V + 1).

    Words are counted over all training texts. The counts of the most frequent words, KNOWN_WORDS at most, are
    broadcast; rarer words are joined with theirs. The number of words with vectors and of training steps grows with the
    training texts. A null text is empty and has its end only. Rows are told apart by
    position, so null and repeated ids keep a row each; a null `training` means held out. Without any training
    text all counts are 0. Other columns are ignored, and no rows give no rows.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "language-model")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       (~F.coalesce(training, F.lit(False))).alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text"))
    learned = rows.filter(~F.col("held_out")).select("text")
    counts = work.save(learned.mapInArrow(_counter, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("kinds")).first()
    n, kinds = total["tokens"] or 0, total["kinds"]

    top = _frequent(counts.filter(F.length("token") > 0), KNOWN_WORDS)
    ends = counts.filter(F.length("token") == 0).agg(F.sum("n")).first()[0] or 0
    modelled = top[:int(WORDS_PER_ROOT * n ** 0.5)]
    classes = {END: STOP, **{t: k + 2 for k, (t, _) in enumerate(modelled)}}
    covered = ends + sum(c for _, c in modelled)
    frequency = np.array([n - covered, ends, *(c for _, c in modelled)], np.float64) + 1
    # The baseline counts every kind of word once more, which is where it has room for new ones.
    rare_kinds = max(kinds - len(classes), 0)
    model = train_bilinear(learned, classes, frequency / frequency.sum(), n, 1 + rare_kinds / (n - covered + 1))

    # Every known word's log10(c + 1); the last entry, for words that are joined later, adds nothing here.
    vocabulary = pa.array([END, *(t for t, _ in top)], pa.binary())
    logs = np.log10(np.array([ends, *(c for _, c in top), 0], np.float64) + 1)
    class_of = np.array([STOP, *(classes.get(t, RARE) for t, _ in top), RARE])
    base_total = np.log10(n + kinds + 1)
    rare_total = np.log10(n - covered + rare_kinds + 1)
    scored = work.save(rows.mapInArrow(
        _scorer(spark.sparkContext.broadcast((vocabulary, class_of, logs, model))),
        "row long, id long, held_out boolean, n_tokens long, n_joined long, base double, model double, n_rare long, rare array<binary>"), "scored")
    joined = (scored.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count(F.lit(1)).alias("times"))
              .join(counts, "token").groupBy("row")
              .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.sum("times").alias("found")))
    # A token is unknown if it was left to the join and has no count there.
    none, logs_joined = F.lit(0), F.coalesce("logs", F.lit(0.0))
    missing_end = F.lit(0 if ends else 1)
    return scored.drop("rare").join(joined, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_tokens") - F.col("n_joined") + F.coalesce("found", none) - missing_end).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + logs_joined - F.col("n_tokens") * F.lit(float(base_total))).alias("base_score"),
        (F.col("model") + logs_joined - F.col("n_rare") * F.lit(float(rare_total))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' scores of every document; a seventh of the documents is held out of training."""
    return score_texts(input_table(spark, data_dir, "documents"), fold("doc_id", 7) != 2)
