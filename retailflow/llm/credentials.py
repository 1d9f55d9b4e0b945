"""Finds secrets in texts, also those that only their surroundings give away.

Assigned secrets, access identifiers and long hexadecimal strings are reported wherever they stand. A bare random-looking
string is a weak candidate: it is reported only if the other parts of a credential stand near it in the same paragraph, an
access identifier, or a login and an endpoint. Candidates and parts meet in an interval join over buckets of the text.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.storage import Workspace, input_table

#: A secret under a name that says so, such as password = "...": the second group holds it.
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Identifiers of cloud access keys, and long hexadecimal strings such as keys and digests.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_ASSIGNED = 6
KINDS = ["assign", "access", "hex", "linked"]

#: The account a secret belongs to, and the place where it opens something.
LOGIN = r"""(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,}"""
ENDPOINT = r"""[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+|(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9][A-Za-z0-9.:-]+"""
#: A bare string that may be a secret: long, with digits and letters of both cases.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{16,}"
#: A candidate begins at most this many characters before a part or behind it.
REACH = 200

_ascii = lambda pattern: re.compile(pattern, re.IGNORECASE | re.ASCII)
_SPANS = [("access", re.compile(ACCESS)), ("hex", re.compile(HEX))]
_PARTS = [("login", _ascii(LOGIN)), ("endpoint", _ascii(ENDPOINT))]
_assign, _candidate, _paragraph = _ascii(ASSIGN), re.compile(CANDIDATE), re.compile(r"\n[ \t\r]*\n")
# One pass over all texts tells which of them need a closer look.
_LIKELY = f"{ACCESS}|{HEX}|(?i:{ASSIGN})|(?i:{LOGIN})"

SPAN_TYPE = "array<struct<start:bigint,end:bigint,kind:string>>"
PART_TYPE = "array<struct<scope:bigint,start:bigint,end:bigint,kind:string>>"


def secret_spans(text: str) -> list:
    """(start, end, kind) of everything that is reported by itself, in code points."""
    spans = [(m.start(), m.end(), "assign") for m in _assign.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    return sorted(spans + [(*m.span(), kind) for kind, pattern in _SPANS for m in pattern.finditer(text)],
                  key=lambda s: (s[0], KINDS.index(s[2])))


def credential_parts(text: str, spans: list) -> list:
    """(paragraph, start, end, kind) of weak candidates and of what may complete them; none if nothing could be linked."""
    parts = [(start, end, kind) for start, end, kind in spans if kind == "access"]
    parts += [(*m.span(), kind) for kind, pattern in _PARTS for m in pattern.finditer(text)]
    if not any(kind != "endpoint" for _, _, kind in parts):
        return []
    # Characters of reported spans, logins and endpoints are no candidates.
    taken = np.zeros(len(text) + 1, np.int32)
    for start, end, _ in spans + parts:
        taken[start] += 1
        taken[end] -= 1
    taken = np.concatenate([[0], np.cumsum(np.cumsum(taken[:-1]) > 0)])
    weak = [(*m.span(), "candidate") for m in _candidate.finditer(text) if taken[m.end()] == taken[m.start()]]
    if not weak:
        return []
    breaks = [m.start() for m in _paragraph.finditer(text)]
    parts += weak
    return [(int(scope), *part) for scope, part in zip(np.searchsorted(breaks, [p[0] for p in parts]), parts)]


def _scanner(batches):
    """Arrow function: (id, text) to the id, the spans reported by themselves and the parts to be linked."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    part = pa.list_(pa.struct([("scope", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    for batch in batches:
        likely = pc.match_substring_regex(batch.column(1), _LIKELY).fill_null(False).to_numpy(zero_copy_only=False)
        spans, parts = [[] for _ in likely], [[] for _ in likely]
        for row in np.flatnonzero(likely).tolist():
            text = batch.column(1)[row].as_py()
            found = secret_spans(text)
            spans[row] = [dict(zip(("start", "end", "kind"), s)) for s in found]
            parts[row] = [dict(zip(("scope", "start", "end", "kind"), p)) for p in credential_parts(text, found)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, span), pa.array(parts, part)], ["id", "spans", "parts"])


def link_parts(scanned: DataFrame) -> DataFrame:
    """(row, credentials): each candidate that other parts complete, with its nearest part of every kind.

    Parts reach REACH characters beyond both ends and are listed in every bucket of that length which they reach; a
    candidate meets those of the bucket in which it begins. Parts do not overlap much, so a bucket holds few.
    """
    parts = scanned.filter(F.size("parts") > 0).select("row", F.explode("parts").alias("part")).select("row", "part.*")
    low, high = F.floor((F.col("start") - REACH) / REACH), F.floor((F.col("end") + REACH) / REACH)
    others = parts.filter("kind != 'candidate'").select(
        "row", "scope", F.struct("start", "end").alias("part"), "kind", F.explode(F.sequence(low, high)).alias("bucket"))
    weak = parts.filter("kind = 'candidate'").select("row", "scope", "start", "end", F.floor(F.col("start") / REACH).alias("bucket"))
    near = weak.join(others, ["row", "scope", "bucket"]).filter(
        f"start between part.start - {REACH} and part.end + {REACH}")
    gap = F.struct(F.greatest(F.col("part.start") - F.col("end"), F.col("start") - F.col("part.end")), "part")
    nearest = lambda kind: F.min_by(F.when(F.col("kind") == kind, F.col("part")), F.when(F.col("kind") == kind, gap)).alias(kind)
    found = near.groupBy("row", "start", "end").agg(nearest("access"), nearest("login"), nearest("endpoint"))
    complete = found.filter("access is not null or (login is not null and endpoint is not null)")
    # A text's own credentials are no more than its characters.
    return complete.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "access", "login", "endpoint"))).alias("credentials"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, spans and credentials.

    spans lists start, end (exclusive) and kind of everything found in the whole text, in code points and by start: assign,
    access, hex and linked, the last for strings that only the parts around them give away. credentials tells for each
    linked string the nearest access identifier, login and endpoint. Both are empty for null and empty texts. Rows are told
    apart by a number of their own, so repeated and null ids do no harm; other columns are ignored, and no rows give no rows.
    """
    work = Workspace(docs.sparkSession, "secrets")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scanned = work.save(source.mapInArrow(_scanner, f"id {kind}, spans {SPAN_TYPE}, parts {PART_TYPE}")
                        .withColumn("row", F.monotonically_increasing_id()), "scanned")
    found = scanned.select("id", "row", "spans").join(link_parts(scanned), "row", "left")
    credentials = F.coalesce("credentials", F.array())
    linked = F.transform(credentials, lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.lit("linked").alias("kind")))
    return found.select(F.col("id").alias(id_col), in_order(F.concat("spans", linked)).alias("spans"), credentials.alias("credentials"))


def in_order(spans):
    """Spans by start, then kind in the order of KINDS."""
    kinds = F.array(*map(F.lit, KINDS))
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: how many secrets of each plain kind it holds, a SHA-256 digest of those, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("spans", lambda s: s["kind"] != "linked")
    return found.select(id_col, *map(count, KINDS[:3]), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("linked"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents."""
    return secret_report(scan_secrets(input_table(spark, data_dir, "documents")))
