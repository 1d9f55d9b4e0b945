"""Token counts that follow edits: only the text around an edit is encoded again.

A text is split into pre-tokens, which the vocabulary encodes one by one. Runs of
pre-tokens are the leaves of a segment tree whose nodes hold the characters and
tokens below them. An edit finds its leaves by character position, encodes from
there until a pre-token ends where one ended before, and updates the sums above.
"""

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm import words

#: Splits a text into pre-tokens, as byte-pair vocabularies of this kind expect.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How many characters behind its own end a pre-token can depend on.
CONTEXT = 3
LEAF = 64
CACHE_ENTRIES = 400_000


class TokenCounter:
    """Number of tokens of a pre-token, by a file of ranked byte-pair tokens."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ready = None

    def __getstate__(self):
        return {"ranks": self.ranks, "_ready": None}

    def counts(self, pretokens) -> list:
        if self._ready is None:
            import tiktoken

            coder = tiktoken.Encoding("counts", pat_str=PRETOKENS, mergeable_ranks=self.ranks, special_tokens={})
            self._ready = coder, regex.compile(PRETOKENS), {}
        coder, _, known = self._ready
        out = list(map(known.get, pretokens))
        if None in out:
            if len(known) > CACHE_ENTRIES:
                known.clear()
            for k, n in enumerate(out):
                if n is None:
                    out[k] = known[pretokens[k]] = len(coder.encode_ordinary(pretokens[k]))
        return out

    def split(self, text: str) -> list:
        self.counts(())
        return self._ready[1].findall(text)

    def split_from(self, text: str, start: int):
        """The pre-tokens from a boundary on, one at a time."""
        self.counts(())
        return (m.group() for m in self._ready[1].finditer(text, start))


class TokenTree:
    """Sums of characters and tokens over the pre-tokens of one text; node k has the children 2k and 2k + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: TokenCounter):
        pretokens = counter.split(text)
        lengths, counts = np.array(list(map(len, pretokens)), np.int64), np.array(counter.counts(pretokens), np.int64)
        starts = np.arange(0, len(pretokens), LEAF)
        leaves = 1 << max(0, int(len(starts) - 1).bit_length()) if len(starts) else 1
        tree = cls(np.zeros(2 * leaves, np.int64), np.zeros(2 * leaves, np.int64))
        for sums, values in ((tree.chars, lengths), (tree.tokens, counts)):
            if len(starts):
                sums[leaves: leaves + len(starts)] = np.add.reduceat(values, starts)
            level = leaves
            while level > 1:
                sums[level // 2: level] = sums[level: 2 * level: 2] + sums[level + 1: 2 * level: 2]
                level //= 2
        return tree

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def find(self, position: int):
        """The leaf that holds a character, and where that leaf begins."""
        node, begins = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= begins + self.chars[node] and self.chars[node + 1]:
                begins += int(self.chars[node])
                node += 1
        return node, begins

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def edit(self, text: str, start: int, end: int, new: str, counter: TokenCounter):
        """Replaces text[start:end] by new: the edited text, and how many characters were encoded again."""
        size = len(text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        edited = text[:start] + new + text[end:]
        grown = len(edited) - size
        first, begins = self.find(max(start - CONTEXT, 0))
        last, last_begins = self.find(max(end - 1, 0))
        if last < first:
            last, last_begins = first, begins
        stop = last_begins + int(self.chars[last]) + grown  # where the old boundary behind the edit lies now
        pretokens, at = [], begins
        for pretoken in counter.split_from(edited, begins):
            while at > stop and last + 1 < 2 * self.leaves:
                last += 1
                stop += int(self.chars[last])
            if at == stop and at >= start + len(new):
                break
            pretokens.append(pretoken)
            at += len(pretoken)
        while at > stop:
            last += 1
            stop += int(self.chars[last])
        counts = counter.counts(pretokens)
        share = -(-len(pretokens) // (last - first + 1)) or 1
        for k, leaf in enumerate(range(first, last + 1)):
            own = slice(k * share, (k + 1) * share)
            self._set(leaf, sum(map(len, pretokens[own])), sum(counts[own]))
        return edited, at - begins


def default_ranks() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _grower(counter):
    def grow(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column("text")):
                trees = [TokenTree.of(t or "", counter.value) for t in texts.to_pylist()]
                sums = [pa.array([getattr(t, name) for t in trees], pa.list_(pa.int64())) for name in ("chars", "tokens")]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *sums], [*part.schema.names, "chars", "tokens"])
    return grow


def with_token_trees(docs: DataFrame, counter: TokenCounter, id_col: str = "doc_id", text_col: str = "text",
                     edits_col: str = None) -> DataFrame:
    """(id, text, edits, chars, tokens): every row's text with its segment tree, whose node 1 holds the totals.

    A null text is an empty one and has no tokens. Without `edits_col`, edits is null.
    """
    edits = F.col(edits_col) if edits_col else F.lit(None)
    kind = "array<struct<start:int,stop:int,new:string>>"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), edits.cast(kind).alias("edits"))
    return rows.mapInArrow(_grower(docs.sparkSession.sparkContext.broadcast(counter)),
                           f"id long, text string, edits {kind}, chars array<long>, tokens array<long>")


def _editor(counter):
    def edit(batches):
        for batch in batches:
            for first, texts in words.slices(batch.column("text")):
                part = batch.slice(first, len(texts))
                rows = {"text": [], "chars": [], "tokens": [], "before": [], "encoded": []}
                columns = [part.column(c) for c in ("text", "edits", "chars", "tokens")]
                for text, edits, chars, tokens in zip(*columns):
                    tree = TokenTree(chars.values.to_numpy(zero_copy_only=False).copy(), tokens.values.to_numpy(zero_copy_only=False).copy())
                    text, encoded, before = text.as_py(), 0, tree.total
                    for e in edits.as_py() or ():
                        if e is not None:
                            text, n = tree.edit(text, e["start"] or 0, e["stop"] or 0, e["new"] or "", counter.value)
                            encoded += n
                    for name, value in zip(rows, (text, tree.chars, tree.tokens, before, encoded)):
                        rows[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(rows["text"], pa.string()), pa.array(rows["chars"], pa.list_(pa.int64())),
                     pa.array(rows["tokens"], pa.list_(pa.int64())), pa.array(rows["before"], pa.int64()),
                     pa.array(rows["encoded"], pa.int64())], ["id", "text", "chars", "tokens", "tokens_before", "chars_encoded"])
    return edit


def apply_edits(trees: DataFrame, counter: TokenCounter) -> DataFrame:
    """Applies each row's edits in order and keeps its tree up to date.

    An edit replaces the characters from start to stop (counted from 0 in the text as the earlier
    edits left it, cut to its length) by new; a null position is 0, a null new text is empty, a null edit does nothing.
    Returns (id, text, chars, tokens, tokens_before, chars_encoded), the latter being the
    characters that had to be encoded again.
    """
    return trees.mapInArrow(_editor(trees.sparkSession.sparkContext.broadcast(counter)),
                            "id long, text string, chars array<long>, tokens array<long>, tokens_before long, chars_encoded long")


def recount_tokens(docs: DataFrame, counter: TokenCounter, edits_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every row before and after its edits: id, tokens_before, tokens_after, chars_after, chars_encoded.

    Null and repeated ids keep a row each; other columns are ignored.
    """
    edited = apply_edits(with_token_trees(docs, counter, id_col, text_col, edits_col), counter)
    return edited.select(F.col("id").alias(id_col), "tokens_before", F.get("tokens", F.lit(1)).alias("tokens_after"),
                         F.get("chars", F.lit(1)).alias("chars_after"), "chars_encoded")
