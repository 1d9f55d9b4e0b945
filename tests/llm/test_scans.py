"""Decontamination, language ID, license scan and language model against plain counts over made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import decontamination, language_id, language_model, licenses

ODD = [(901, None), (902, ""), (903, " \n"), (904, "a"), (905, "z " * 50000), (None, "some text"), (904, "a")]


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


def test_items_are_found_in_long_documents(spark):
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, rng.randint(5, 90)))) for k in range(60)]
    docs, want = [], set()
    for d in range(120):
        text = words(rng, rng.choice([20, 300, 6000]))
        if d % 2:
            k = rng.randrange(60)
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() + "," for w in items[k][1].split()]
            want.add((d, k))
        docs.append((d, " ".join(text)))
    docs = spark.createDataFrame(docs + ODD, "doc_id long, text string")
    items = spark.createDataFrame(items + [(98, None), (99, "a few words"), (3, items[3][1])], "item_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert {r.containment for r in found} == {1.0}
    clean = decontamination.without_contained_items(docs, items)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - len(want)


def test_items_need_four_fifths_of_their_shingles(spark):
    item = [f"w{k}" for k in range(44)]  # 40 shingles; a changed word breaks five of them
    docs = [(1, " ".join(item[:10] + ["x"] + item[11:])), (2, " ".join(item[:10] + ["x"] + item[11:30] + ["y"] + item[31:]))]
    found = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.containment, r.first_word) for r in found.collect()] == [(1, 7, 0.875, 0)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcdeé", "bb": "abxyzü", "cc": "жзиклм"}
    rows = [(k, " ".join(words(rng, rng.randint(2, 60), letters[lang])), lang) for k in range(600) for lang in [rng.choice(sorted(letters))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id % 3 > 0").union(docs.limit(1).select("doc_id", F.lit(None), "lang")))
    got = {r.doc_id: r for r in language_id.predict_languages(docs.filter("doc_id % 3 = 0"), model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in rows if k in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got.values())
    odd = language_id.predict_languages(spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (None, "жзи")], "doc_id long, text string"), model)
    assert sorted(((r.doc_id, r.lang_pred) for r in odd.collect()), key=str) == [(1, "und"), (2, "und"), (3, "und"), (None, "cc")]


def test_untrained_language_model_knows_nothing(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.predict_languages(docs, language_id.train(docs)).collect()] == [(1, "und", 0.0)]


def license_places(text):
    tokens = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    places = [(i, label) for phrase, label in licenses.PHRASES for p in [phrase.encode().split()]
              for i in range(len(tokens)) if tokens[i: i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(tokens), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_equal_plain_search(spark):
    rng = random.Random(6)
    parts = ["cc by", "CC-BY", "by cc by", "general public", "General  Public\nLicense", "license", "all rights", "ALL RIGHTS RESERVED.",
             "reserved", "é", "cc", "\x00", "ccé by", "3"]
    rows = [(k, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for k in range(200)] + ODD
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, str(r.first_word), str(r.last_word), r.base_labels) for r in got) == sorted(
        (str(k), n, b, str(f), str(last), labels) for k, t in rows for n, b, f, last, labels in [license_places(t)])


def test_notices_with_changed_words(spark):
    notice = dict((label, text) for text, label in licenses.NOTICES)["mit"].split()
    texts = [(1, " ".join(notice)), (2, " ".join(notice[:12] + ["really"] + notice[12:])), (3, " ".join(notice[:10])), (4, "of the software")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [got[k].labels for k in (1, 2, 3, 4)] == ["mit", "mit", "", ""]
    assert got[1].score == 1 and 0.8 <= got[2].score < 1 and got[1].base_labels == ""


def test_long_notices_and_single_words(spark):
    rng = random.Random(9)
    notice = [f"n{k}" for k in range(150)]
    shuffled = [w for k in rng.sample(range(50), 50) for w in notice[3 * k: 3 * k + 3]]
    texts = [(1, " ".join(["x"] * 5 + notice)), (2, " ".join(notice[:60] + ["new"] + notice[60:])), (3, " ".join(notice[:100])),
             (4, "WTFPL, really"), (5, " ".join(shuffled)), (6, "the wtfpl or wtfpl")]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame(texts, "doc_id long, text string"), phrases=[("wtfpl", "wtfpl")], notices=[(" ".join(notice), "long")]).collect()}
    assert [got[k].labels for k in range(1, 7)] == ["long", "long", "", "wtfpl", "", "wtfpl"]
    assert (got[1].score, got[6].n_base, got[6].first_word, got[6].last_word) == (1.0, 2, 1, 3)


def test_short_items_are_always_found(spark):
    rng = random.Random(12)
    items = [(k, " ".join(words(rng, k % 6 + 1, "abcdefghijklmnop"))) for k in range(1500)]
    docs = [(k, " ".join([*words(rng, rng.choice([0, 40, 400]), "qrstuvwxyz"), text, *words(rng, 30, "qrstuvwxyz")])) for k, text in items]
    found = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in found.collect()}
    assert all((k, k) in found for k, _ in items)
    texts = dict(docs)
    assert all(f" {dict(items)[i]} " in f" {texts[d]} " for d, i in found)
    assert all(texts[d].split()[r.first_word] == dict(items)[i].split()[0] for (d, i), r in found.items())


def test_language_scores_equal_plain_bayes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "ORDERS", 1)
    rows = [(1, "aab", "x"), (2, "bbbc", "y"), (3, "", "y"), (4, "b", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    counts, docs = {"x": Counter("aab"), "y": Counter("bbbc")}, {"x": 1, "y": 2}
    for text in ["abc", "bb", "a"]:
        weight = {}
        for lang, own in counts.items():
            total = sum(own.values()) + 0.5 * language_id.BUCKETS
            weight[lang] = docs[lang] / 3 * math.prod((own[c] + 0.5) / total for c in text)
        best = max(weight, key=weight.get)
        names, scores = model.predict([text])
        assert names == [best] and scores[0] == pytest.approx(weight[best] / sum(weight.values()), rel=1e-4)


def test_notice_in_short_pieces(spark):
    notice = dict((label, text) for text, label in licenses.NOTICES)["mit"].split()
    for at in (21, 14, 7):
        notice.insert(at, "dnl")
    texts = [(1, "some words before " + " ".join(notice)), (2, "persons use the software and the list of this software")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].labels, got[2].labels) == ("mit", "") and got[1].score == 25 / 28


@pytest.mark.parametrize("known", [200_000, 20])
def test_baseline_equals_plain_counts_and_the_model_beats_it(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known)
    monkeypatch.setattr(language_model, "WORDS_PER_ROOT", 0.15)
    monkeypatch.setattr(language_model, "LEAST_PAIRS", 400_000)
    rng = random.Random(2)
    follow = {w: [rng.choice("abcdefghij") for _ in range(2)] for w in "abcdefghij"}
    rows = []
    for k in range(300):
        text = ["a"]
        for _ in range(rng.randint(0, 60)):
            text.append(rng.choice(follow[text[-1]]))
        rows.append((k, " ".join(text + words(rng, 2)).upper()))
    rows += ODD
    train = Counter()
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    for k, t in rows:
        if k is not None and k % 7 != 2:
            train.update(tokens(t))
    total = sum(train.values())
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 2).collect()
    want = sorted((str(k), len(tokens(t)), sum(train[w] > 0 for w in tokens(t)), total,
                   round(sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in tokens(t)), 5)) for k, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in got) == want
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_next_word_probabilities_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_PAIRS", 300_000)
    texts = spark.createDataFrame([("a b " * 20,), ("b a c",), ("c " * 9,)], "text string")
    classes = {b"": 1, b"a": 2, b"b": 3, b"c": 4}
    model = language_model.train_bilinear(texts, classes, np.array([.02, .06, .35, .35, .22]), 55)
    before, after = np.repeat(np.arange(5), 5), np.tile(np.arange(5), 5)
    chances = 10 ** model.log10(before, after).reshape(5, 5)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)
    assert chances[2].argmax() == 3 and chances[4].argmax() == 4  # b follows a, and c follows c


def test_frequent_words_stop_before_a_frequency_that_too_many_reach(spark):
    counts = spark.createDataFrame([(b"a", 90), (b"c", 7), (b"b", 7), *((b"r%d" % k, 1) for k in range(20))], "token binary, n long")
    assert language_model._frequent(counts, 22) == [(b"a", 90), (b"b", 7), (b"c", 7)]
    assert len(language_model._frequent(counts, 23)) == 23
    assert language_model._frequent(counts, 0) == language_model._frequent(counts.limit(0), 5) == []


def test_scores_without_training_texts(spark):
    got = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (got.held_out, got.n_tokens, got.n_known, got.train_tokens, got.base_score) == (True, 3, 0, 0, 0.0)


def test_numerals_and_fractions_are_no_letters():
    model = language_id.LanguageModel([{"lang": "en", "bucket": -1, "n": 1}, {"lang": "en", "bucket": 7, "n": 3}])
    texts = ["\u00bd \u00b2 \u2167 12_3", "\u4f60", "x", "", None]
    assert model.predict(texts)[0] == ["und", "en", "en", "und", "und"]
