"""Files and folders on any file system that Spark can reach."""

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def file_stamps(spark: SparkSession, path: str) -> dict:
    """Each data file at or below path, with its size and modification time."""
    store, place = _located(spark, path)
    files, stamps = store.listFiles(place, True), {}
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            stamps[status.getPath().toString()] = f"{status.getLen()}-{status.getModificationTime()}"
    return stamps


def folders(spark: SparkSession, path: str) -> dict:
    """The paths of the folders directly below path, by name; none if path does not exist."""
    store, place = _located(spark, path)
    found = store.listStatus(place) if store.exists(place) else []
    return {s.getPath().getName(): s.getPath().toString() for s in found if s.isDirectory()}


def newest_text(spark: SparkSession, pattern: str) -> str:
    """The content of the newest file that matches a pattern, or None."""
    store, place = _located(spark, pattern)
    found = sorted(store.globStatus(place) or [], key=lambda s: (s.getModificationTime(), s.getPath().toString()))
    if not found:
        return None
    stream = store.open(found[-1].getPath())
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file, which appears under its name only when it is complete."""
    store, place = _located(spark, path)
    draft = place.suffix(".draft")
    stream = store.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    store.rename(draft, place)


def remove_folder(spark: SparkSession, path: str) -> None:
    store, place = _located(spark, path)
    store.delete(place, True)
