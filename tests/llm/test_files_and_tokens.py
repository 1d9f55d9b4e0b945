"""Shards, archives, pieces and token trees: exact round trips over made-up rows."""

import base64
import hashlib
import os
import random
import zlib

import pytest

from pyspark.sql import functions as F

from retailflow.llm import pieces, sharding, token_counts, warc

TEXTS = ["", " ", "Hello  world", "x\ny\té ▁ñ 😀", "snake_case_(x)_{1}", "The 'quick' brown's fox", "ab" * 30000, None]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(3)
    rows = [(k, "é" * rng.randint(0, 40), "own") for k in range(500)] + [(None, None, "own"), (7, "again", "own")]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), shards=8).collect()
    assert len(placed) == len(rows)
    placed.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in placed]
    assert ids == sorted(ids)
    sizes = [sum(len((r.text or "").encode()) + 1 for r in placed if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 81
    for s in range(8):
        own = [r.slot for r in placed if r.shard == s]
        assert own == list(range(len(own)))


def test_shards_equal_plain_sums_whatever_the_columns_are_called(spark):
    rng = random.Random(4)
    rows = [(k, "t" * rng.choice([0, 3, 50, 900]), k, "a", "b", "c") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _part long, _size string, _row string, Slot string")
    placed = sharding.balanced_shards(docs, shards=5)
    assert placed.columns == ["doc_id", "text", "_part", "_size", "_row", "shard", "slot"]
    total, before, want = sum(len(r[1]) + 1 for r in rows), 0, []
    for r in rows:
        want.append((*r[:5], min(4, int((before + (len(r[1]) + 1) / 2) * 5 // total))))
        before += len(r[1]) + 1
    assert sorted(tuple(r)[:6] for r in placed.collect()) == want


def test_archives_are_read_by_many_tasks(spark, scratch):
    rows = [(k, f"page {k} " * 500) for k in range(400)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, html string"), f"{scratch}/warc-many")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    read = warc.read_archives(archives, f"{scratch}/warc-many", 1000).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in read) == list(range(400)) and len({r.task for r in read}) > 4


def test_written_shards_hold_all_rows(spark, scratch):
    docs = spark.createDataFrame([(k, "t" * k) for k in range(50)], "doc_id long, text string")
    sharding.write_shards(sharding.balanced_shards(docs, shards=3), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert {r.shard for r in back.collect()} == {0, 1, 2} and back.count() == 50
    assert sharding.balanced_shards(docs.limit(0)).collect() == []


@pytest.mark.parametrize("split", [37, 1 << 20])
def test_archives_round_trip(spark, scratch, split):
    rng = random.Random(5)
    html = [None, "", "<p>é</p>", "same", "x" * 100000, *("".join(rng.choice("<ab> é") for _ in range(rng.randint(1, 900))) for _ in range(60))]
    rows = [(k, html[k % len(html)] if k < 90 else "same") for k in range(130)]
    folder = f"{scratch}/warc-{split}"
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, html string"), folder)
    got = {r.page_id: r for r in warc.read_archives(archives, folder, split).collect()}
    payloads = {k: (h or "").encode() for k, h in rows}
    first = {}
    for k, p in sorted(payloads.items()):
        first.setdefault(p, k)
    assert archives.count() and set(got) == set(payloads)
    for k, p in payloads.items():
        r = got[k]
        response = first[p] == k
        assert (r.record_type, r.refers_to) == (("response", None) if response else ("revisit", first[p]))
        assert (r.payload_bytes, r.payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert r.payload == (p if response else None)


def test_reader_skips_magic_bytes_that_begin_no_record(scratch):
    record = warc.record(1, b"payload", "D")
    junk = b"\x1f\x8b\x08\x00 not a member" + zlib.compress(b"x") + b"\x1f\x8b\x08"
    path = f"{scratch}/odd.warc.gz"
    with open(path, "wb") as out:
        out.write(junk + record + junk + record)
    with open(path, "rb") as stream:
        for cut in range(0, os.path.getsize(path) + 1, 5):
            size = os.path.getsize(path)
            found = [*warc.members(stream, 0, cut), *warc.members(stream, cut, size)]
            assert [warc.parse_record(c)["payload"] for c in found] == [b"payload"] * 2


def test_pieces_equal_the_library_and_decode_to_the_text(tokenizers):
    import sentencepiece

    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    coder, library = pieces.load_pieces(file), sentencepiece.SentencePieceProcessor(model_file=file)
    rng = random.Random(9)
    made = ["".join(rng.choice("ab the_({;:\n\t éñ0'st") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    for text in [t for t in TEXTS if t is not None] + made:
        ids = coder.encode(text).tolist()
        assert coder.decode(ids) == text
        if "▁" not in text:  # the library reads this character as a space
            assert ids == library.encode(text)


def test_encoded_documents_decode_again(spark, tokenizers):
    coder = pieces.load_pieces(os.path.join(tokenizers, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)] + [(None, "a", 1)], "doc_id long, text string, ids int")
    encoded = pieces.encode_documents(docs, coder)
    assert all(r.lossless for r in encoded.collect())
    assert {(r.doc_id, r.text) for r in pieces.decode_documents(encoded, coder).collect()} == {*((k, t or "") for k, t in enumerate(TEXTS)), (None, "a")}


def test_edited_trees_equal_a_full_count(tokenizers, monkeypatch):
    import tiktoken

    counter = token_counts.TokenCounter(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=token_counts.PRETOKENS, mergeable_ranks=counter.ranks, special_tokens={})
    rng = random.Random(3)
    made = lambda n: "".join(rng.choice("abthe 'slrv  \n12.,é") for _ in range(n))
    for leaf in (2, 64):
        monkeypatch.setattr(token_counts, "LEAF", leaf)
        for _ in range(300):
            text = made(rng.choice([0, 1, 5, 40, 300]))
            tree = token_counts.TokenTree.of(text, counter)
            for _ in range(4):
                start = rng.randint(0, len(text) + 1)
                text, _ = tree.edit(text, start, start + rng.choice([0, 1, 5, 50]), made(rng.choice([0, 1, 3, 30])), counter)
                assert (tree.total, tree.chars[1]) == (len(plain.encode_ordinary(text)), len(text))


def test_an_edit_encodes_only_its_surroundings(spark, tokenizers):
    counter = token_counts.TokenCounter(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "some words " * 20000, [(50000, 50004, "new")]), (2, None, None), (None, "a b", [None, (0, None, None)])],
                                 "doc_id long, text string, edits array<struct<start:int,stop:int,new:string>>")
    got = {r.doc_id: r for r in token_counts.recount_tokens(docs, counter, "edits").collect()}
    assert got[1].chars_encoded < 2000 and got[1].chars_after == 219999
    assert (got[2].tokens_before, got[2].tokens_after) == (0, 0) and got[None].tokens_after == got[None].tokens_before == 2
