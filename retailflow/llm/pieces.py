"""Encoding text into SentencePiece ids and back, by a streaming Viterbi pass over piece boundaries.

The pass keeps, for each character boundary, the one piece that ends the best
segmentation of the text up to there. For a byte-pair vocabulary the best
segmentation is the one its merges give; it is recognised locally, because a
sequence of pieces is the merged form of its text exactly if each two neighbours
are. Only a window of the longest piece matters for what follows, so ids are
committed, and the window forgotten, as soon as all paths that can still grow
share a boundary.
"""

import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import words
from retailflow.llm.storage import input_table

CACHE_ENTRIES = 500_000
_PAIR = 1 << 24  # keys of two pieces in one number


class PieceCoder:
    """Encoder and decoder of one vocabulary of (piece, score, kind), spaces written as U+2581."""

    def __init__(self, pieces, scores, byte_ids, prefix_space: bool = True):
        self.prefix_space = prefix_space
        self.ids = {p.replace("▁", " "): k for k, p in enumerate(pieces) if p is not None}
        self.scores = {p.replace("▁", " "): s for p, s in zip(pieces, scores) if p is not None}
        self.byte_ids = byte_ids
        self.bytes = [b"" if p is None else p.replace("▁", " ").encode() for p in pieces]
        for value, k in enumerate(byte_ids):
            self.bytes[k] = bytes([value])
        self.names = [None if p is None else p.replace("▁", " ") for p in pieces]
        self.start = len(pieces)  # stands for the beginning of a text; higher numbers are characters without a piece
        self.longest = max(map(len, self.ids))
        self.pattern = self._pattern()
        self._forms, self._pairs, self._segments = {}, {}, {}

    def __getstate__(self):
        return {**self.__dict__, "_forms": {}, "_pairs": {}, "_segments": {}}

    def _pattern(self):
        """Splits text where no piece of the vocabulary can cross: before spaces, and around signs that never join letters."""
        several = [p for p in self.ids if len(p) > 1]
        if any(re.search("[^ ] ", p) for p in several):
            return re.compile("(?s).+")
        signs = set(map(chr, range(128))) - set(" " + string.ascii_letters + string.digits)
        neighbours = {pair for p in several for pair in zip(p, p[1:]) if " " not in pair}
        while crossing := {c for pair in neighbours for c in pair if c in signs and not signs.issuperset(pair)}:
            signs -= crossing
        if not signs:
            return re.compile(" *[^ ]+| +")
        own = re.escape("".join(sorted(signs)))
        return re.compile(f" *[{own}]+| *[^ {own}]+| +")

    def _merged(self, text: str):
        """The pieces that merging the best pair first leaves of a short text."""
        form = self._forms.get(text)
        if form is None:
            form, scores = list(text), self.scores
            while len(form) > 1:
                best, at = None, -1
                for k in range(len(form) - 1):
                    score = scores.get(form[k] + form[k + 1])
                    if score is not None and (best is None or score > best):
                        best, at = score, k
                if best is None:
                    break
                form[at: at + 2] = [form[at] + form[at + 1]]
            if len(self._forms) > CACHE_ENTRIES:
                self._forms.clear()
            self._forms[text] = form = len(form), form[0]
        return form

    def _follows(self, before: int, piece: int) -> bool:
        """Whether piece can stand after `before` (or at the start) in a merged text."""
        if len(self._pairs) > CACHE_ENTRIES:
            self._pairs.clear()
        if before == self.start:
            fits = self._merged(self._name(piece))[0] == 1
        else:
            fits = self._merged(self._name(before) + self._name(piece)) == (2, self._name(before))
        self._pairs[before * _PAIR + piece] = fits
        return fits

    def _name(self, piece: int) -> str:
        return self.names[piece] if piece < self.start else chr(piece - self.start - 1)

    def segment(self, text: str) -> list:
        """The pieces of a text; a character without a piece is self.start + 1 + its code point.

        Memory follows the longest piece, whatever the text's length.
        """
        find, known, longest, follows = self.ids.get, self._pairs.get, self.longest, self._follows
        window = 4 * longest
        done, base, last, sizes = [], 0, [self.start], [0]  # last[k]: the piece that ends at boundary base + k
        for end in range(1, len(text) + 1):
            # One piece only can end here, so the order is free; short ones are the most frequent.
            for begin in range(end - 1, (base if end - base <= longest else end - longest) - 1, -1):
                piece = find(text[begin:end])
                if piece is None:
                    if end - begin > 1:
                        continue
                    piece = self.start + 1 + ord(text[begin])
                before = last[begin - base]
                fits = known(before * _PAIR + piece)
                if fits or fits is None and follows(before, piece):
                    break
            last.append(piece)
            sizes.append(end - begin)
            if end - base > window:
                shared = self._converged(sizes, longest)
                if shared:
                    done += self._path(last, sizes, shared)
                    last, sizes, base = last[shared:], sizes[shared:], base + shared
        return done + self._path(last, sizes, len(last) - 1)

    @staticmethod
    def _path(last, sizes, end: int):
        path = []
        while end > 0:
            path.append(last[end])
            end -= sizes[end]
        return path[::-1]

    @staticmethod
    def _converged(sizes, longest: int) -> int:
        """The last boundary that lies on the paths of all boundaries where a next piece can start."""
        alive = set(range(len(sizes) - longest, len(sizes)))
        while len(alive) > 1:
            end = max(alive)
            alive.discard(end)
            alive.add(max(0, end - sizes[end]))
        return alive.pop()

    def _segment_ids(self, text: str) -> bytes:
        out = self.segment(text)
        if max(out) > self.start:
            out = [k for piece in out for k in ([piece] if piece < self.start else
                                                [self.byte_ids[b] for b in self._name(piece).encode("utf-8", "surrogatepass")])]
        out = array("i", out).tobytes()
        if len(text) <= 64:
            if len(self._segments) > CACHE_ENTRIES:
                self._segments.clear()
            self._segments[text] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; unknown characters become their UTF-8 bytes."""
        if not text:
            return np.zeros(0, np.int32)
        known, new = self._segments.get, self._segment_ids
        parts = self.pattern.findall(" " + text if self.prefix_space else text)
        return np.frombuffer(b"".join([known(p) or new(p) for p in parts]), np.int32)

    def decode(self, ids) -> str:
        """The text of a sequence of ids, without the leading space that `encode` adds."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix_space and text.startswith(" ") else text


def load_pieces(model_file: str) -> PieceCoder:
    """The coder of a SentencePiece byte-pair model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [None if model.is_byte(k) or model.is_control(k) or model.is_unknown(k) else model.id_to_piece(k) for k in every]
    return PieceCoder(plain, [model.get_score(k) for k in every], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def _lists(arrays):
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def _encoder(coder):
    def encode(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column(1)):
                texts = texts.to_pylist()
                ids = [coder.value.encode(t or "") for t in texts]
                same = [coder.value.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), _lists(ids), pa.array(same)],
                                                 ["id", "ids", "lossless"])
    return encode


def encode_documents(docs: DataFrame, coder: PieceCoder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ids, their number, and whether decoding them gives the text back.

    Whole texts are encoded, whatever their length. A null or empty text has no ids. Rows are
    independent: null and repeated ids come back as they are, other columns are ignored.
    """
    encoded = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _encoder(docs.sparkSession.sparkContext.broadcast(coder)), "id long, ids array<int>, lossless boolean")
    return encoded.select(F.col("id").alias(id_col), "ids", F.size("ids").alias("n_ids"), "lossless")


def _decoder(coder):
    def decode(batches):
        for batch in batches:
            texts = [None if i is None else coder.value.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])
    return decode


def decode_documents(encoded: DataFrame, coder: PieceCoder, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of each row's ids; null ids give a null text."""
    return encoded.select(F.col(id_col).cast("long").alias("id"), ids_col).mapInArrow(
        _decoder(encoded.sparkSession.sparkContext.broadcast(coder)), "id long, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str = None) -> DataFrame:
    """SentencePiece ids of every document, each decoded again and compared with its text."""
    return encode_documents(input_table(spark, data_dir, "documents"), load_pieces(model_file or default_model()))


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
