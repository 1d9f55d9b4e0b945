"""Periodic runs against a brute-force search over small texts made up for the test."""

import hashlib

import numpy as np

from retailflow.llm.periodic_runs import periodic_runs, run_report


def brute_runs(words):
    """Every run, by trying all periods at all starts and keeping what no smaller period explains."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = np.random.default_rng(11)
    texts = []
    for k in range(260):
        words = [f"w{x}" for x in rng.integers(0, rng.choice([2, 3, 50]), rng.integers(1, 60))]
        for _ in range(int(rng.integers(0, 3))):
            period = [f"v{x}" for x in rng.integers(0, 40, rng.choice([1, 2, 7, 8, 9, 16, 17, 31, 33, 70]))]
            repeats = rng.choice([2.9, 3.9, 4.0, 4.3, 9.0])
            at = int(rng.integers(0, len(words) + 1))
            words[at:at] = (period * 10)[: int(len(period) * repeats)]
        texts.append(words)
    nested = (["a"] * 7 + ["b"]) * 5 + ["c"]
    return texts + [nested, nested * 6, ["x"] * 3000, ["x", "y"] * 3, ["x"] * 5, ["A", "a"] * 2]


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(k, "\t\n "[k % 3].join(words) + " " * (k % 2)) for k, words in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert any(len(got[k].runs) > 1 for k in got)
    for k, words in enumerate(texts):
        expected = brute_runs(words)
        assert [tuple(r) for r in got[k].runs] == sorted(expected, key=lambda r: (r[0], r[2])), (k, words)
        assert got[k].collapsed == collapse(words, expected) and got[k].n_words == len(words)


def test_report_and_odd_rows(spark):
    rows = [(1, "a b " * 4 + "c " * 8 + "  end", "x"), (2, None, "x"), (2, " \n ", None), (None, "a", "x"), (1, "q " * 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
           for r in run_report(periodic_runs(docs)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {(1, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c   end")), (2, 0, None, None, None, None, sha(""), sha("")),
                   (None, 0, None, None, None, None, sha(""), sha("a")), (1, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("q"))}
    assert periodic_runs(docs.limit(0)).count() == 0


def test_one_very_long_text(spark):
    rng = np.random.default_rng(12)
    block = [f"w{x}" for x in rng.integers(0, 10 ** 6, 30_000)]
    words = [f"u{x}" for x in rng.integers(0, 1000, 50_000)] + block * 5
    found = periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id int, text string")).first()
    assert [tuple(r) for r in found.runs] == [(50_000, 150_000, 30_000)]
    assert found.collapsed == " ".join(words[:80_000])
