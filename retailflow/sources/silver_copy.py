"""Silver rows of a landing folder, kept up to date file by file.

Landed files are cleaned once. Only an item name that was missing can change later, when another landing adds an item for
its category and price. Such rows are kept apart, in slots by category and price: a new landing cleans its own files, and
then fills again only the slots for which the item lookup changed.

Layout below a root folder, with one folder for each landing:

    landing-<id>/rows                 all rows; the column part tells what they are:
                                        settled    silver rows that no later landing changes
                                        fillable   silver rows that came without an item
                                        dropped    rows without a measure or date, which the lookup reads too
    landing-<id>/prices               the first item of each category and price
    landing-<id>/lookup               the item lookup as of this landing
    landing-<id>/filled/slot=<n>      fillable rows with the item they get
    snapshot-<id>.json                which of these folders make up silver, and which landed files they cover
"""

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow import __version__
from retailflow.operators import cleaning
from retailflow.schema import ID_ONCE, SILVER_COLUMNS, SILVER_SCHEMA
from retailflow.sources.files import file_stamps, folders, newest_text, remove_folder, write_text

#: Rows without an item are dealt into so many slots, the least that is filled again at once.
SLOTS = 16
#: The rows of a slot go to so many tasks at most, as one slot can hold much of the table.
SPREAD = 64
#: Landed bytes for each task that looks for ids that come again.
SHARE = 8 << 20
#: A slot in more pieces than this is written as one again.
MOST_PIECES = 8

# Raised when the layout changes, so that copies in another one are cleaned anew.
_VERSION = f"{__version__}+3"

_EMPTY = {"version": _VERSION, "files": {}, "landings": [], "settled": [], "prices": [], "lookup": None, "filled": {}}

_COLUMNS = [*SILVER_COLUMNS, ID_ONCE]
_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields) + f", {ID_ONCE} boolean"
_MARKED_SCHEMA = f"{_SCHEMA}, part string, " + ", ".join(f"{m} boolean" for m in cleaning.REPAIR_MARKS)

# Landings that this process wrote, the only ones of which it removes anything.
_written = set()


def _read(spark: SparkSession, paths: list, schema=_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _part(spark: SparkSession, paths: list, name: str) -> DataFrame:
    """The settled, fillable or dropped rows of some landings."""
    return _read(spark, paths, _MARKED_SCHEMA).where(F.col("part") == name).select(*_COLUMNS)


def _write(df: DataFrame, path: str, *partitions) -> dict:
    """Writes df and returns the folder of each partition."""
    df.write.partitionBy(*partitions).parquet(path)
    return {name.split("=")[1]: folder for name, folder in folders(df.sparkSession, path).items()}


def _slot(price_key) -> Column:
    return F.pmod(F.hash("category", price_key), F.lit(SLOTS)).alias("slot")


def _changed_slots(spark: SparkSession, before: str, after: str) -> set:
    """Slots with a category and price that had another item before, or none."""
    new = spark.read.parquet(after).join(spark.read.parquet(before), ["category", "price_key", "item"], "left_anti")
    return {str(r.slot) for r in new.select(_slot(F.col("price_key"))).distinct().collect()}


def add_landing(spark: SparkSession, root: str, landed: DataFrame, files: dict, before: dict) -> dict:
    """Cleans landed rows of new files and returns the snapshot that covers them too."""
    landing = f"landing-{uuid.uuid4().hex[:12]}"
    _written.add(landing)
    path = f"{root}/{landing}"
    # A small landing may be read by few tasks. Dealing its rows out before they are parsed spreads the parsing.
    arrived = sum(int(stamp.split("-")[0]) for file, stamp in files.items() if file not in before["files"])
    reads = landed.rdd.getNumPartitions()
    if reads < spark.sparkContext.defaultParallelism:
        landed = landed.repartition("transaction_id")
    repaired = cleaning.repaired_rows(landed)
    part = (F.when(~cleaning.usable(repaired), "dropped").when(F.col("item").isNull() & F.col("category").isNotNull(), "fillable")
            .otherwise("settled"))
    typed = repaired.withColumn("part", part).transform(cleaning.finalize_quantity).select(*SILVER_COLUMNS, "part", *cleaning.REPAIR_MARKS)
    rows = f"{path}/rows"
    dealt = typed.repartition(max(reads, arrived // SHARE + 1), F.xxhash64("transaction_id"), cleaning.without_id())
    cleaning.mark_single_ids(dealt).write.parquet(rows)

    prices, lookup = f"{path}/prices", f"{path}/lookup"
    cleaning.first_items(_read(spark, [rows])).write.parquet(prices)
    cleaning.lookup_entries(cleaning.merged_first_items(spark.read.parquet(*before["prices"], prices))).write.parquet(lookup)

    again = _changed_slots(spark, before["lookup"], lookup) if before["lookup"] else set()
    again |= {slot for slot, pieces in before["filled"].items() if len(pieces) >= MOST_PIECES}
    slots = {slot: pieces for slot, pieces in before["filled"].items() if slot not in again}
    replaced = [piece for slot in again for piece in before["filled"].get(slot, [])]
    unnamed = _part(spark, [rows], "fillable").unionByName(_read(spark, replaced)).withColumn("item", F.lit(None).cast("string"))
    filled = cleaning.impute_item(unnamed, spark.read.parquet(lookup)).select(*_COLUMNS, _slot(cleaning.price_key("price_per_unit")))
    for slot, piece in _write(filled.repartition("slot", F.pmod(F.hash("transaction_id"), F.lit(SPREAD))), f"{path}/filled", "slot").items():
        slots[slot] = slots.get(slot, []) + [piece]
    return {"version": _VERSION, "files": files, "landings": before["landings"] + [path],
            "settled": before["settled"] + [rows],
            "prices": before["prices"] + [prices], "lookup": lookup, "filled": slots}


def _folders_of(snapshot: dict) -> set:
    return {*snapshot["landings"], snapshot["lookup"], *(piece for pieces in snapshot["filled"].values() for piece in pieces)} - {None}


def current_snapshot(spark: SparkSession, root: str, table_path: str) -> dict:
    """The snapshot that covers exactly the files of a landed table, brought up to date if need be.

    Files that were added are cleaned alone. If a known file changed or is gone, everything is cleaned anew. Folders that
    a new snapshot replaces are removed if this process wrote them; frames that still read them have to be asked for again.
    """
    files = file_stamps(spark, table_path)
    latest = newest_text(spark, f"{root}/snapshot-*.json")
    before = json.loads(latest) if latest else _EMPTY
    if before["files"] == files and before["version"] == _VERSION and before["landings"]:
        return before
    grown = before["version"] == _VERSION and before["files"].items() <= files.items()
    known = before if grown else _EMPTY
    landed = _read(spark, sorted(set(files) - set(known["files"])), spark.read.parquet(table_path).schema)
    after = add_landing(spark, root, landed, files, known)
    write_text(spark, f"{root}/snapshot-{uuid.uuid4().hex[:12]}.json", json.dumps(after))
    for folder in _folders_of(before) - _folders_of(after):
        if not _written.isdisjoint(folder.split("/")):
            remove_folder(spark, folder)
    return after


def silver_rows(spark: SparkSession, snapshot: dict) -> DataFrame:
    """The silver table that a snapshot describes, with the mark of ids that come once.

    Each landing marks its own ids. With several landings any id may come again, so no row is marked then.
    """
    filled = _read(spark, [piece for pieces in snapshot["filled"].values() for piece in pieces])
    rows = _part(spark, snapshot["settled"], "settled").unionByName(filled)
    return rows if len(snapshot["landings"]) == 1 else rows.drop(ID_ONCE)


def repair_counts(spark: SparkSession, snapshot: dict) -> DataFrame:
    """The repair audit of all rows that a snapshot covers, from their marks instead of the landed text."""
    rows = cleaning.impute_item(_read(spark, snapshot["settled"], _MARKED_SCHEMA), spark.read.parquet(snapshot["lookup"]))
    return cleaning.audit_counts(rows, F.col("part") != "dropped")
