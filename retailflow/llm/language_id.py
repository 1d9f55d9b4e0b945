"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import words
from retailflow.llm.storage import input_table

BUCKETS = 1 << 16
ORDERS = 3
UNKNOWN = "und"
_letter = regex.compile(r"\p{L}")


def _ngram_buckets(texts):
    """Per order 1 to ORDERS, the buckets of the n-grams at every character, and where each text starts and ends.

    Texts are lower-cased; an n-gram may reach past the end of its text into blanks, never into the next text.
    """
    texts = [(t or "").lower() for t in texts]
    lengths = np.array([len(t) for t in texts], np.int64)
    pad = " " * ORDERS
    points = np.frombuffer((pad.join(texts) + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths + ORDERS)])[:-1]
    n = len(points) - ORDERS
    hashes, orders = np.zeros(n, np.uint32), []
    for k in range(ORDERS):
        hashes = (hashes + points[k: k + n] + np.uint32(k + 1)) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        orders.append((hashes * np.uint32(0x85EBCA77) >> np.uint32(16)).astype(np.int64))
    return orders, starts, lengths


def _counter(batches):
    """Arrow function: (text, lang) to n-gram counts per language; bucket -1 counts documents."""
    totals = {}
    for batch in batches:
        for first, texts in words.slices(batch.column(0)):
            langs = batch.column(1).slice(first, len(texts)).to_pylist()
            orders, starts, lengths = _ngram_buckets(texts.to_pylist())
            names = sorted(set(langs))
            code = np.array([names.index(x) for x in langs])
            inside = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths) + np.arange(lengths.sum())
            base = np.repeat(code, lengths) * BUCKETS
            counts = sum(np.bincount(base + o[inside], minlength=len(names) * BUCKETS) for o in orders)
            for k, name in enumerate(names):
                ngrams, docs = totals.get(name, (0, 0))
                totals[name] = ngrams + counts[k * BUCKETS: (k + 1) * BUCKETS], docs + int((code == k).sum())
    for name, (ngrams, docs) in totals.items():
        some = np.flatnonzero(ngrams)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * (len(some) + 1)), pa.array(np.append(some, -1), pa.int32()),
             pa.array(np.append(ngrams[some], docs), pa.int64())], ["lang", "bucket", "n"])


class LanguageModel:
    """Log-probabilities of n-gram buckets (languages x BUCKETS) and the languages' log-priors.

    Each entry of counts has a language, one or many buckets and their counts; bucket -1 counts documents.
    """

    def __init__(self, counts, smoothing: float = 0.5):
        self.languages = sorted({row["lang"] for row in counts})
        code = {name: k for k, name in enumerate(self.languages)}
        ngrams, docs = np.full((BUCKETS, len(code)), smoothing), np.ones(len(code))
        for row in counts:
            bucket, n = np.atleast_1d(row["bucket"]), np.atleast_1d(row["n"])
            docs[code[row["lang"]]] = n[bucket < 0].sum() or 1
            ngrams[bucket[bucket >= 0], code[row["lang"]]] += n[bucket >= 0]
        self.weights = np.log(ngrams / ngrams.sum(axis=0)).astype(np.float32).T.copy()
        self.priors = np.log(docs / docs.sum())

    def predict(self, texts):
        """(language, posterior probability) per text; a text without a letter has no language."""
        scores = np.tile(self.priors, (len(texts), 1))
        orders, starts, lengths = _ngram_buckets(texts)
        full = np.flatnonzero(lengths)
        bounds = np.stack([starts[full], starts[full] + lengths[full]], axis=1).ravel()
        for buckets in orders if self.languages and len(full) else ():
            for k in range(len(self.languages)):
                sums = np.add.reduceat(np.append(self.weights[k][buckets], 0), bounds, dtype=np.float64)
                scores[full, k] += sums[::2]
        known = np.array([bool(t and self.languages and _letter.search(t)) for t in texts], bool)
        best = scores.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        with np.errstate(under="ignore"):
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1) if self.languages else known * 0.0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from every row of docs that has a text and a language.

    Tasks count n-grams into a fixed number of buckets and Spark adds the counts up, so the model's
    size depends on the number of languages only. The driver gets one packed row per language.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = labelled.mapInArrow(_counter, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    packed = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).toArrow()
    entries = (column.values for chunk in packed.column("counts").chunks for column in chunk)
    return LanguageModel([{"lang": lang, "bucket": own.field("bucket").to_numpy(), "n": own.field("n").to_numpy()}
                          for lang, own in zip(packed.column("lang").to_pylist(), entries)])


def _predictor(model):
    def predict(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column("text")):
                names, scores = model.value.predict(texts.to_pylist())
                rest = batch.slice(first, len(texts)).select([c for c in batch.schema.names if c != "text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*rest.schema.names, "lang_pred", "score"])
    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep=("doc_id",)) -> DataFrame:
    """Adds lang_pred and score (posterior probability, 0 to 1) to the `keep` columns of every row.

    Only the text decides. A text that is null or has no letter is `und` with score 0, and so is every
    text if nothing was learned. Equal scores go to the first language by name. Repeated rows
    and null ids are predicted like any other; no rows give no rows.
    """
    source = docs.select(*keep, F.col(text_col).alias("text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return source.mapInArrow(_predictor(docs.sparkSession.sparkContext.broadcast(model)),
                             f"{types}, lang_pred string, score double")


def _language_filter(model, text_col: str, min_score: float):
    def known(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column(text_col)):
                names, scores = model.value.predict(texts.to_pylist())
                yield batch.slice(first, len(texts)).filter(pa.array((np.array(names) != UNKNOWN) & (scores >= min_score)))
    return known


def filter_languages(docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text") -> DataFrame:
    """The rows of docs, all columns as they are, whose text has a language of at least `min_score`."""
    return docs.mapInArrow(_language_filter(docs.sparkSession.sparkContext.broadcast(model), text_col, min_score), docs.schema)


def fold(id_col: str, folds: int):
    """A document's fold: the checksum of its id's text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = input_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "text")
    model = train(docs.filter(fold("doc_id", 3) != 1))
    return predict_languages(rows, model, keep=("doc_id", "held_out"))
