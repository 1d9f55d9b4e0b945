"""Finding license phrases and notices by diagonal voting, in DataFrame operations only.

Two consecutive words of a document that also stand in a template vote for the
diagonal on which the template would begin. A diagonal with all votes of a phrase
is an exact place of it. Diagonals close to each other are one passage with words
added or left out, however short its pieces are; it counts as a notice if it covers
most of the template in the template's order.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.sources.tables import read_table

#: Phrases of which every exact place is reported: text and label.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

#: Openings of common license notices: text and label.
NOTICES = (
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met", "bsd"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction", "mit"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", "gpl-notice"),
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[0-9A-Za-z\x80-\U0010FFFF]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def _pair(words: Column, at: Column) -> Column:
    return F.xxhash64(F.lower(F.get(words, at)), F.lower(F.get(words, at + 1)))


def _single(words: Column, at: Column) -> Column:
    return F.xxhash64(F.lower(F.get(words, at)))


def templates(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """(pair, label, exact, pairs, at): every word pair of the templates, and one entry that each document matches.

    A template of one word has that word in place of a pair.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
                                for group, exact in ((phrases, True), (notices, False)) for t, label in group])).alias("t")
    rows = (spark.range(1).select(texts).select("t.*").withColumn("words", words_of(F.col("text"))).filter("size(words) > 0")
            .withColumn("pairs", F.greatest(F.size("words") - 1, F.lit(1)))
            .select("label", "exact", "pairs", "words", F.explode(F.sequence(F.lit(0), F.col("pairs") - 1)).alias("at")))
    unit = F.when(F.size("words") == 1, _single(F.col("words"), F.col("at"))).otherwise(_pair(F.col("words"), F.col("at")))
    everyone = spark.range(1).select(F.lit(0).cast("long").alias("pair"), F.lit(None).cast("string").alias("label"),
                                     F.lit(False).alias("exact"), F.lit(1).alias("pairs"), F.lit(0).alias("at"))
    return rows.select(unit.alias("pair"), "label", "exact", "pairs", "at").union(everyone)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES, notices=NOTICES,
                  coverage: float = 0.8, max_shift: int = 3) -> DataFrame:
    """License phrases and notices in every row of docs.

    Returns `id_col`, n_words, n_base (places where a phrase stands word for word),
    first_word and last_word (smallest and largest start of such a place, words
    counted from 0), base_labels and labels (distinct, sorted, comma-joined; labels also
    names notices) and score (largest share of a template found). A notice counts from
    `coverage` of its word pairs on, in order, with at most `max_shift` words added or
    left out between its parts. Templates may have any length.

    Letters A-Z match in either case. A null, empty or wordless text has no words and
    no labels. Rows are told apart by position, so null and repeated ids keep a row each;
    other columns are ignored. Only votes are shuffled, never texts; the templates are broadcast, as
    their size is fixed.
    """
    spark = docs.sparkSession
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
            .withColumn("n_words", F.size("words")))
    at = F.col("position")
    pair, everyone = _pair(F.col("words"), at), F.lit(0).cast("long")
    # The place behind the last word meets the entry that each document matches.
    behind = at == F.col("n_words")
    unit = F.when(behind, everyone).otherwise(pair)
    if any(len(re.findall(WORD, text)) == 1 for text, _ in (*phrases, *notices)):
        # Single words vote as well, but only if a template has no pair.
        unit = F.explode(F.when(behind, F.array(everyone)).otherwise(F.array(pair, _single(F.col("words"), at))))
    positions = rows.select("row", "id", "n_words", "words", F.explode(F.sequence(F.lit(0), F.col("n_words"))).alias("position"))
    pairs = positions.select("row", "id", "n_words", "position", unit.alias("pair"))
    group = ["row", "id", "n_words", "label", "exact", "pairs"]
    votes = pairs.join(F.broadcast(templates(spark, phrases, notices)), "pair").select(*group, "at", (at - F.col("at")).alias("start"))
    template = Window.partitionBy("row", "label", "exact", "pairs").orderBy("start", "at")
    shift = F.col("start") - F.lag("start").over(template)
    apart = shift.isNull() | (shift > F.when(F.col("exact"), 0).otherwise(max_shift))
    # The template positions of a passage in the order of the document; each counts if it lies behind all before it.
    places = F.transform(F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("at")).alias("word"), "at"))), lambda v: v["at"])
    in_order = F.aggregate(places, F.struct(F.lit(-1).alias("last"), F.lit(0).alias("n")), lambda held, own: F.struct(
        F.greatest(held["last"], own).alias("last"), (held["n"] + (own > held["last"]).cast("int")).alias("n")), lambda held: held["n"])
    passages = (votes.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(template))
                .groupBy(*group, "passage").agg(in_order.alias("votes"), F.min("start").alias("start"))
                .withColumn("share", F.col("votes") / F.col("pairs"))
                # A phrase counts whole only. A single vote far from all others is chance: common word pairs stand anywhere.
                .filter(F.when(F.col("exact"), F.col("share") == 1).otherwise((F.col("votes") > 1) | (F.col("share") >= coverage))))
    base = F.col("exact")
    named = F.when(F.col("share") >= coverage, F.col("label"))
    joined = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    return passages.groupBy("row", "id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"), joined(named).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
    ).select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
             "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
