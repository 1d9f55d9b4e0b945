"""Reading delivered transaction CSV files.

A delivery folder holds files whose first line is the eleven-field header (possibly after a byte-order mark) and whose
lines may end with a carriage return. Spark's CSV reader drops each file's header and splits large files across tasks,
but hands every line over whole: lines are taken apart by the same rules as the franchise lines that arrive as a table,
so a quoted field never runs into the next line. A line without exactly eleven fields is quarantined with its file name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources.franchise_csv import clean_line, loaded_and_quarantined, split_fields

#: A code point that no text may hold, so that the reader finds one field in every line.
NO_SEPARATOR = "\uffff"


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of every line below path but the headers. Lines of white space only count as empty."""
    lines = (
        spark.read.schema("line string")
        .option("header", True)
        .option("sep", NO_SEPARATOR)
        .option("quote", "")
        .option("lineSep", "\n")
        .csv(path)
        .select(F.col("_metadata.file_name").alias("file_name"), "line")
    )
    return split_fields(lines.withColumn("line", clean_line()))


def read_csv_deliveries(spark: SparkSession, path: str):
    """(rows, quarantined lines) of every CSV file under path.

    rows: the eleven business columns as text plus source_file, the file name.
    quarantined lines: file_name, line_text and field_count of lines with a wrong field count.
    """
    return loaded_and_quarantined(delivered_lines(spark, path))
