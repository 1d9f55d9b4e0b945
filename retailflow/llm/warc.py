"""Writing pages to WARC archives, and a splittable reader of such archives.

Archives are gzip files with one member per record. They are written and read
through the file system that the path names (a local or shared folder, or any
store that Arrow can open).
"""

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.storage import Workspace, input_table

MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
FILE_BYTES = 64 << 20
#: Ranges are read by one task each, or by this many tasks a core if there are more.
TASKS_PER_CORE = 16


def _open_folder(folder: str):
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def record(page_id, payload: bytes, digest: str, refers_to=None) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a revisit that only names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str):
    """Arrow function: (page id, html, refers_to) to the names and sizes of the archives written."""
    def write(batches):
        store, root = _open_folder(folder)
        out = name = None
        written = 0
        for batch in batches:
            for page_id, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, written = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                payload = (html or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                written += out.write(record(page_id, payload, digest, first))
                if written >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [written]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "bytes": [written]})
    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Writes one record per page to archives in `folder` and returns their (name, bytes).

    Of pages with equal payloads, the one with the smallest id is a response and the
    others are revisits of it; rows that repeat that id are responses too. Pages
    without an id are responses unless a page with an id has their payload. The
    returned table lists exactly the archives of finished tasks: a task that
    runs again writes new files, and leftovers of lost tasks are never listed.
    """
    work = Workspace(pages.sparkSession, "archives")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"),
                        F.sha1(F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")).alias("digest"))
    firsts = work.save(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                       .filter("n > 1 and first is not null").select("digest", "first"), "repeated")
    store, root = _open_folder(folder)
    store.create_dir(root)
    typed = rows.join(firsts, "digest", "left").select(
        "page_id", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    return work.save(typed.mapInArrow(_writer(folder), "name string, bytes long"), "manifest")


def _member(stream, start: int):
    """Decodes the gzip member at start: (content, end), or None if no WARC record begins there."""
    stream.seek(start)
    unpack = zlib.decompressobj(31)
    parts, position, checked, size = [], start, False, 4096
    while not unpack.eof:
        data = stream.read(size)  # small at first: most members are much shorter than a full read
        size = min(2 * size, _READ)
        if not data:
            return None
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        position += len(data)
        if not checked:
            head = b"".join(parts)
            if not b"WARC/1.".startswith(head[:7]):
                return None
            checked = len(head) >= 7
    return b"".join(parts), position - len(unpack.unused_data)


def members(stream, start: int, end: int):
    """The content of every record that begins at start <= position < end, read to its own end."""
    position = start
    while position < end:
        found = _member(stream, position)
        if found:
            content, position = found
            yield content
            continue
        # Look for the next magic bytes; they may lie across two reads.
        position += 1
        while position < end:
            stream.seek(position)
            data = stream.read(min(_READ, end - position) + len(MAGIC) - 1)
            at = data.find(MAGIC)
            if at >= 0:
                position += at
                break
            position += max(1, len(data) - len(MAGIC) + 1)


def parse_record(content: bytes) -> dict:
    """Headers and payload of one record. A revisit has no payload, but tells its length."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    kind = fields["WARC-Type"]
    page = lambda name: (m := re.search(r"-?\d+", fields.get(name, ""))) and int(m[0])
    return {"page_id": page("WARC-Record-ID"), "payload": payload if kind == "response" else None,
            "payload_bytes": len(payload) if kind == "response" else int(length[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": kind,
            "refers_to": page("WARC-Refers-To")}


_RECORD = pa.schema([("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _reader(folder: str):
    def read(batches):
        store, _ = _open_folder(folder)
        for batch in batches:
            for name, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(name) as stream:
                    rows, held = [], 0
                    for content in members(stream, start, end):
                        rows.append(parse_record(content))
                        held += len(content)
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD)
    return read


def read_archives(archives: DataFrame, folder: str, split_bytes: int = 8 << 20) -> DataFrame:
    """All records of the archives (name, bytes), read in byte ranges of `split_bytes`.

    A range looks for gzip magic, takes a candidate only if it decodes to a WARC
    header, and owns the records that begin inside it, so each record comes back
    once whatever the ranges are.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))
    spans = archives.select("name", F.explode(starts).alias("start"), "bytes")
    spans = spans.select("name", "start", F.least(F.col("start") + split_bytes, F.col("bytes")).alias("end"))
    # The list of ranges is tiny, so adaptive execution would read them all in one task, were their number of tasks not set.
    ranges = archives.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    tasks = min(int(ranges), TASKS_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism)
    return spans.repartition(tasks).mapInArrow(
        _reader(folder), "page_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and reads the archives back: each page's payload digest, and the page it repeats."""
    folder = Workspace(spark, "warc").folder("pages")
    archives = write_archives(input_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).drop("payload")
