"""A training-corpus pipeline: language filter, near-duplicate removal, benchmark decontamination, encoding.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `run` writes each stage's result to the
shared checkpoint folder and hands the table on. All stages but the last keep the columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import decontamination, language_id, pieces, text_join
from retailflow.llm.storage import Workspace, input_table, share_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: no letters, or no language more likely than all others together."""
    share_package(spark)
    return language_id.filter_languages(docs, language_id.train(docs), min_score=0.5)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class, the one with the smallest id.

    Rows are told apart by a written number, as ids may be null or repeated.
    """
    share_package(spark)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    rows = Workspace(spark, "repeats").save(numbered, "rows")
    classes = text_join.jaccard_join(rows.select("row", "doc.text"), id_col="row").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    return rows.join(classes.groupBy("class_id").agg(first).select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item; null and empty texts contain none."""
    return decontamination.without_contained_items(docs, input_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' SentencePiece ids, each decoded again and compared with its text; null and empty texts have none."""
    share_package(spark)
    return pieces.encode_documents(docs, pieces.load_pieces(pieces.default_model()))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    work = Workspace(spark, "corpus")
    docs = input_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
