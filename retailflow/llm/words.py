"""Words, shingles and MinHash signatures of Arrow text columns, computed with numpy.

Everything works on the UTF-8 bytes of many texts at once, so the cost per word
is a few array operations. A text of any length is read whole; temporary arrays
follow the slice being worked on, not the batch.
"""

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_SEGMENT = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_codes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Bytes of words between ASCII white space.
SPACED = ~np.isin(_codes, np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))
#: Bytes of words made of ASCII letters, digits and any other script.
PLAIN = (_codes >= 128) | np.isin(_codes, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int):
    if len(_powers["up"]) < n:
        size = max(n, 2 * _SEGMENT)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES):
    """(first row, rows) pieces of a text column of about max_bytes each; a longer text is a piece of its own."""
    sizes = texts.fill_null("").cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary())
    _, offsets = flat_bytes(sizes)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def flat_bytes(texts: pa.Array):
    """The UTF-8 bytes of all texts in a row and where each text starts and ends; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED):
    """Where each word starts and ends in the bytes of consecutive texts; no word reaches into the next text."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = table[data]
    here = inside[1:-1]
    begins, ends = here & ~inside[:-2], here & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < n)]
    begins[edge] = here[edge]
    ends[edge - 1] = here[edge - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array, table: np.ndarray = SPACED):
    """64-bit hashes of all words, ASCII letters lower-cased, and the word bounds of each text."""
    data, offsets = flat_bytes(texts)
    starts, ends = word_spans(data, offsets, table)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, side="right")))
        a, b = starts[i], ends[j - 1]
        up, down = _power_tables(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((LOWER[data[a:b]].astype(np.uint64) + np.uint64(1)) * up[: b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        hashes[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int = 5):
    """Hashes of every run of `size` words and their bounds per text; a shorter text with words is one shingle."""
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, (lengths > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], counts)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = padded[at]
    for j in range(1, size):
        total = total * _BASE + padded[at + j]
    for row in np.flatnonzero((lengths > 0) & (lengths < size)):
        short = np.uint64(0)
        with np.errstate(over="ignore"):
            for h in hashes[bounds[row]: bounds[row + 1]]:
                short = short * _BASE + h
        total[ends[row]] = short + np.uint64(lengths[row])
    return mix(total), ends


class MinHash:
    """`size` minimum hashes of shingle sets; equal positions agree with the sets' Jaccard similarity."""

    def __init__(self, size: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.size = size
        self.factors = rng.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 1 << 32, size, dtype=np.uint32)

    def of_runs(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Signatures (runs x size) of the consecutive runs of shingles that begin at starts (none empty)."""
        out = np.empty((len(starts), self.size), np.uint32)
        if len(starts):
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for j in range(self.size):
                out[:, j] = np.minimum.reduceat(short * self.factors[j] + self.shifts[j], starts)
        return out
