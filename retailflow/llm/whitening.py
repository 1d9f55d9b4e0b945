"""Whitens integer-scaled vectors from an exact covariance.

Cross-products are counted, not multiplied: the bits of every dimension are packed across rows into machine words, and
for two bits of two dimensions the ones of their bitwise AND are counted and weighted. All totals are whole numbers of
any size, so the covariance is centred without rounding before its eigenvectors are taken.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.storage import Workspace, input_table

#: Vector entries are scaled by this and rounded down.
SCALE = 256
#: Totals travel as two parts, value = high * LIMB + low, so that Spark can add them up whatever their size.
LIMB = 1 << 60


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): the scaled vectors of all rows whose vector is whole and finite, and fits into 64-bit integers."""
    vector = F.col(vector_col).cast("array<double>")
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c * SCALE) < float(1 << 62), F.lit(False)))
    return vectors.filter(fits).select(F.col(id_col).alias("id"), F.transform(vector, lambda c: F.floor(c * SCALE)).alias("x"))


def _by_length(column):
    """(rows, matrix) of the vectors of each length in an Arrow list column, without those of no entries."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)


def cross_products(x: np.ndarray):
    """The column sums and the sums of all products of two columns of an integer matrix, exactly."""
    n, dims = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = np.maximum(1, np.array([int(top).bit_length() for top in shifted.max(axis=0)]))
    firsts = np.cumsum(bits) - bits
    place = np.arange(bits.sum()) - np.repeat(firsts, bits)
    planes = np.zeros((len(place), -(-n // 64) * 8), np.uint8)
    for dim, first in enumerate(firsts.tolist()):
        ones = (shifted[:, dim] >> np.arange(bits[dim], dtype=np.uint64)[:, None]) & np.uint64(1)
        planes[first: first + bits[dim], : -(-n // 8)] = np.packbits(ones.astype(bool), axis=1)
    words = planes.view(np.uint64)
    counts = np.zeros((len(place), len(place)), np.int64)
    for k in range(len(place)):
        counts[k, k:] = np.bitwise_count(words[k] & words[k:]).sum(axis=1, dtype=np.int64)
    counts = np.maximum(counts, counts.T)
    # Plain integers where every total fits, integers of any size otherwise.
    kind = np.int64 if 2 * int(bits.max()) + n.bit_length() < 63 else object
    weight = np.array([1 << b for b in place.tolist()], kind)
    totals = np.add.reduceat(np.add.reduceat(counts.astype(kind) * weight[:, None] * weight, firsts, axis=0), firsts, axis=1).astype(object)
    sums, low = np.add.reduceat(np.diag(counts).astype(kind) * weight, firsts).astype(object), low.astype(object)
    shared = np.outer(sums, low)
    return sums + n * low, totals + shared + shared.T + n * np.outer(low, low)


def _counter(batches):
    """Arrow function over distinct vectors: the totals of a partition, one row per entry of each vector length."""
    held = {}
    for batch in batches:
        for rows, x in _by_length(batch.column(0)):
            sums, products = cross_products(x)
            n, s, p = held.get(x.shape[1], (0, 0, 0))
            held[x.shape[1]] = n + len(rows), s + sums, p + products
    for length, (n, sums, products) in held.items():
        above = np.triu_indices(length)
        a = np.concatenate([[-1], np.full(length, -1), above[0]])
        b = np.concatenate([[-1], np.arange(length), above[1]])
        values = [n, *sums, *products[above]]
        parts = [pa.array([Decimal(int(v)) for v in part], pa.decimal128(38, 0))
                 for part in ([v // LIMB for v in values], [v % LIMB for v in values])]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), length)), pa.array(a), pa.array(b), *parts],
                                         ["length", "a", "b", "high", "low"])


class Whitening:
    """The components of one vector length, fitted to distinct integer vectors of known totals."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray, components: int):
        self.n, self.sums = n, sums
        centred = n * products - np.outer(sums, sums)
        values, axes = np.linalg.eigh((centred / (n * n)).astype(np.float64))
        trace = int(np.trace(centred)) / (n * n)
        top = np.argsort(-values, kind="stable")[:components]
        self.axes, self.values = axes[:, top], values[top]
        # Directions in which the vectors do not vary, but for rounding, cannot be scaled to unit variance.
        self.values[self.values <= len(values) * np.finfo(float).eps * max(trace, 0)] = 0
        self.explained = self.values / trace if trace else np.full(len(top), np.nan)

    def apply(self, x: np.ndarray):
        """Each vector's summed squared deviation, as a list of exact integers, and its whitened coordinates."""
        largest = self.n * int(max(x.max(), -x.min(), 0)) + max(abs(s) for s in self.sums)
        fits = x.shape[1] * largest ** 2 < 1 << 63
        centred = x * self.n - self.sums.astype(np.int64) if fits else x.astype(object) * self.n - self.sums
        scale = np.divide(1, np.sqrt(self.values), out=np.full(len(self.values), np.nan), where=self.values > 0)
        return (centred * centred).sum(axis=1).tolist(), (centred / self.n).astype(np.float64) @ self.axes * scale


def _moments(fits: dict):
    """Arrow function over distinct vectors: sums of whitened coordinates (b = -1) and of their products."""
    def measure(batches):
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                w = fits[x.shape[1]].apply(x)[1]
                a, b = np.triu_indices(w.shape[1])
                sums = np.concatenate([w.sum(axis=0), (w.T @ w)[a, b]])
                a, b = np.concatenate([np.arange(w.shape[1]), a]), np.concatenate([np.full(w.shape[1], -1), b])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), x.shape[1])), pa.array(a), pa.array(b), pa.array(sums)],
                                                 ["length", "a", "b", "total"])
    return measure


def identity_error(distinct: DataFrame, fits: dict) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on all distinct vectors."""
    totals = (distinct.mapInArrow(_moments(fits), "length long, a long, b long, total double")
              .groupBy("length", "a", "b").agg(F.sum("total").alias("total")).collect())
    held = {(r.length, r.a, r.b): r.total / fits[r.length].n for r in totals}
    errors = [abs(v - held[length, a, -1] * held[length, b, -1] - (a == b)) for (length, a, b), v in held.items() if b >= 0]
    return max((e for e in errors if not np.isnan(e)), default=None)


def _transformer(fits: dict, error):
    def transform(batches):
        for batch in batches:
            for rows, x in _by_length(batch.column(1)):
                fit = fits[x.shape[1]]
                deviation, whitened = fit.apply(x)
                k = len(fit.values)
                repeated = [None if d >= 1 << 63 else d for d in deviation for _ in range(k)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(rows) * k, fit.n)), pa.array(repeated, pa.int64()), pa.array(whitened.ravel(), from_pandas=True),
                     pa.array(np.tile(fit.explained, len(rows)), from_pandas=True), pa.array([error] * (len(rows) * k), pa.float64())],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return transform


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """The leading whitened coordinates of all vectors, one row per vector and component.

    Entries are scaled by 256 and rounded down to integers x. Means, covariance and components come from the distinct x
    vectors, n of them with sums S, so copies weigh nothing. Columns: `id_col`, component (from 1, by falling
    eigenvalue), n, deviation (sum of (n * x - S)^2, exact; null beyond a long), whitened (of unit variance; null where the
    vectors do not vary), explained (share of the total variance; null without any) and identity_error (how far the
    covariance of the whitened coordinates, measured over the distinct vectors, is from the identity).

    Vectors that are null, or hold null, non-finite or too large entries, have no rows; neither have those without
    entries. Vectors of different lengths are whitened apart, with one identity_error for all. Repeated and null ids are
    kept, other columns are ignored, and no rows give no rows. The driver holds one number per pair of dimensions.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "whitening")
    rows = integer_vectors(vectors, id_col, vector_col)
    distinct = work.save(rows.select("x").distinct(), "distinct")
    exact = "length long, a long, b long, high decimal(38,0), low decimal(38,0)"
    totals = (distinct.mapInArrow(_counter, exact).groupBy("length", "a", "b")
              .agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
    held = {}
    for r in totals:
        held.setdefault(r.length, {})[r.a, r.b] = int(r.high) * LIMB + int(r.low)
    fits = {}
    for length, values in held.items():
        products = np.array([[values[min(a, b), max(a, b)] for b in range(length)] for a in range(length)], object)
        fits[length] = Whitening(values[-1, -1], np.array([values[-1, b] for b in range(length)], object), products, components)
    error = identity_error(distinct, fits)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _transformer(fits, error), f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    ).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of all embeddings."""
    return whiten(input_table(spark, data_dir, "embeddings"))
