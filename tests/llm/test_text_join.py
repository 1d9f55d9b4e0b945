"""The Jaccard join against brute force over texts made up for the test."""

import random

import numpy as np
import pytest

from retailflow.llm import text_join
from retailflow.llm.text_join import jaccard_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows, threshold):
    sets = [shingles(t) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
    return {i: (min(rows[k][0] for k in range(len(rows)) if label[k] == label[n]), len(links[n])) for n, (i, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(30, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[0]] * 20 + ["one two", "One  TWO", "", None, "  \n", "word " * 30000]
    return list(enumerate(texts))


@pytest.mark.parametrize("part", [1_000_000, 2_000])
def test_links_equal_brute_force(spark, rows, monkeypatch, part):
    monkeypatch.setattr("retailflow.llm.text_join.PART_SHINGLES", part)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join(docs).collect()}
    assert got == brute(rows, 0.8)


def test_prefixes_shorten_until_the_recall_is_reached(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join(docs, trees=6, depth=12, target_recall=0.97).collect()}
    want = brute(rows, 0.8)
    assert sum(got[i] == want[i] for i in want) >= 0.95 * len(want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard_join(docs).collect()), key=str)
    assert got == sorted([(None, None, 0, True), (1, 1, 1, True), (1, 1, 1, True), (2, 2, 0, True)], key=str)
    assert jaccard_join(docs.limit(0)).collect() == []


def test_lone_pairs_at_the_threshold_are_found_beside_a_large_group(spark):
    rng = random.Random(9)
    word = lambda: "%08x" % rng.getrandbits(32)
    texts = []
    for _ in range(3000):
        base = [word() for _ in range(49)]
        texts += [base, base[:44] + [word() for _ in range(5)]]
    base = [word() for _ in range(300)]
    for _ in range(700):
        at = rng.randrange(300)
        texts.append(base[:at] + [word()] + base[at + 1:])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert jaccard_join(docs).filter("doc_id < 6000 and n_links = 1").count() >= 0.985 * 6000


def test_prefixes_follow_the_audited_links():
    recall = np.array([1, 1, 1, .995, .98, .9])
    assert [text_join._prefix_length((100, recall), 16, 0.8, target) for target in (0.9, 0.99, 0.999)] == [5, 3, 2]
    assert text_join._prefix_length((3, np.zeros(9)), 16, 0.8, 0.99) == 6


def test_the_audit_counts_links_by_their_longest_common_prefix(spark, monkeypatch):
    """Pairs just above the threshold: the audit sees each, and its shares match the chance of a common prefix."""
    rng = random.Random(3)
    word = lambda: "%08x" % rng.getrandbits(32)
    texts = []
    for _ in range(200):
        base = [word() for _ in range(49)]
        texts += [base, base[:44] + [word() for _ in range(5)]]
    audits, plain = [], text_join.prefix_recall
    monkeypatch.setattr(text_join, "prefix_recall", lambda *a: audits.append(plain(*a)) or audits[-1])
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    jaccard_join(docs).count()
    linked, recall = audits[0]
    assert linked == 400
    assert np.allclose(recall, 1 - (1 - 0.8 ** np.arange(9)) ** 16, atol=0.05)
