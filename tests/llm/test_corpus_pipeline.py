"""Stages of the corpus pipeline over texts made up for the test."""

import os

import pytest

import corpus_pipeline

ODD = [(None, None, None, "x"), (1, "", "en", "x"), (2, None, None, "x"), (2, None, None, "x"), (3, " 1 2 ", "en", "x")]
COLUMNS = "doc_id long, text string, lang string, row string"


def test_language_stage_keeps_letters_and_all_columns(spark):
    texts = [(k, "plain words that anyone may read", "en", "own") for k in (10, 10, 11)] + [(12, "какие то слова тут", "ru", "own")]
    docs = spark.createDataFrame(ODD + texts, COLUMNS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(texts)


def test_benchmark_stage_drops_documents_with_an_item(spark, scratch):
    item = "what is the name of the longest river"
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(ODD + [(4, f"Quiz: {item.title()}?", "en", "own"), (5, "what is the name", "en", "own")], COLUMNS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.filter("doc_id is null or doc_id != 4").collect()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_encoding_stage_keeps_odd_rows(spark):
    got = corpus_pipeline.encode_pieces(spark, spark.createDataFrame(ODD + [(4, "some words", "en", "x")], COLUMNS), "").collect()
    assert len(got) == 6 and all(r.lossless for r in got) and sorted((r.n_ids for r in got))[:4] == [0, 0, 0, 0]


def test_near_duplicates_go_by_row_not_by_id(spark):
    copied, other = "one two three four five six seven", "a clean text that nobody has copied yet"
    docs = [(5, copied), (2, copied), (5, other), (7, "x y z"), (7, "x y z"), (None, "x y z"), (None, None), (8, "")]
    named = spark.createDataFrame([(*d, f"own {d[0]}") for d in docs], "doc_id long, text string, row string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, named, "")
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(2, copied, "own 2"), (5, other, "own 5"), (7, "x y z", "own 7"), (None, None, "own None"), (8, "", "own 8")], key=str)
