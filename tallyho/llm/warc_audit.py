"""Web archives (WARC files), and an audit that finds where two copies of one differ.

Each record is hashed, and neighbouring records are hashed together into a tree over the
offsets of their file. Copies with equal roots are equal; below a root that differs, only the
branches that differ are followed, down to the damaged records.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.scratch import Scratch

FANOUT = 16
MOST_SENT = 4_000_000  # records whose ends, 8 bytes each, are broadcast
_BREAK = "\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
_DIGEST = re.compile(rb"\r\nWARC-Block-Digest: *sha256:([0-9a-f]{64})", re.IGNORECASE)
_ID = re.compile(rb"\r\nWARC-Record-ID: *<urn:page:(-?\d+)>", re.IGNORECASE)


def write_archive(pages: DataFrame, path: str, written_at: str, records_per_file: int = 2000) -> None:
    """Write pages (page_id, url, html) as WARC files, one resource record for each row.

    ``written_at`` is the records' date, such as 2026-01-31T12:00:00Z. A null html is an empty
    block and a null url is ``about:blank``; blanks and control characters in a url become
    %20. A row without a page_id gets id -1. The folder must not exist.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).cast("string"),
        F.lit(f">\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(html, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit(_BREAK))
    # a record ends with two line breaks, which the text writer puts after each row
    pages.select(F.concat(head, html).alias("value")).write.option("lineSep", _BREAK) \
        .option("maxRecordsPerFile", records_per_file).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The files of an archive: file (its name) and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def record_ends(content: bytes) -> list[int]:
    """Where each record ends. Bytes that don't begin a whole record are left out at the end."""
    ends, at = [], 0
    while (body := content.find(_BREAK.encode(), at)) >= 0 and (length := _LENGTH.search(content, at, body)):
        at = body + 8 + int(length[1])
        if at > len(content):
            break
        ends.append(at)
    return ends


def _intact(record: bytes) -> bool:
    """Whether a record's block has the digest that its head names."""
    head, _, block = record.partition(_BREAK.encode())
    digest = _DIGEST.search(head)
    return bool(digest) and hashlib.sha256(block[:-4]).hexdigest().encode() == digest[1]


_LEAVES = pa.schema([("file", pa.string()), ("node", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                     ("hash", pa.string()), ("page_id", pa.int64()), ("intact", pa.bool_())])


def _leaves(batches):
    """Hash the records of each file (columns: file, content and, unless its own records divide
    it, ends)."""
    for batch in batches:
        for file, content, *ends in zip(*batch.columns, strict=True):
            content, start, rows = content.as_py() or b"", 0, []
            ends = (ends[0].as_py() or []) if ends else record_ends(content)
            # the last leaf is what follows the last record, mostly nothing
            for node, end in enumerate([*ends, None]):
                part = content[start:end]
                page = _ID.search(part, 0, max(part.find(_BREAK.encode()), 0))
                rows.append({"file": file.as_py(), "node": node, "start": start, "end": start + len(part) if end is None else end,
                             "hash": hashlib.sha256(part).hexdigest(), "page_id": int(page[1]) if page else None,
                             "intact": _intact(part) if end is not None else not part})
                start = end
            yield pa.RecordBatch.from_pylist(rows, _LEAVES)


def _parents(nodes: DataFrame) -> DataFrame:
    """Hash up to FANOUT neighbours, with the offsets at which they end, into one node."""
    children = F.array_sort(F.collect_list(F.struct("node", "end", "hash")))
    return nodes.groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(
        F.max("end").alias("end"),
        F.sha2(F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c["end"].cast("string"), c["hash"]))), 256).alias("hash"))


def audit_copies(first: DataFrame, second: DataFrame) -> DataFrame:
    """Byte ranges in which two copies of an archive differ.

    Both have the columns file, unique in each copy, and content. The first copy's records
    divide the files of both. Returns file, start, end, page_id (as either copy names it),
    first_intact and second_intact (whether that copy's record has the digest named in it). A
    file that one copy lacks or has as null counts as empty there, so all its records differ;
    bytes after the last record are a range of their own. Two empty copies don't differ.
    """
    scratch, nothing = Scratch(first.sparkSession, "warc-audit"), F.lit(None).cast("binary").alias("content")

    def leaves(files: DataFrame) -> DataFrame:
        return files.mapInArrow(_leaves, "file string, node long, start long, end long, hash string, page_id long, intact boolean")

    only_second = second.select("file").join(first.select("file"), "file", "left_anti")
    one = scratch.store(leaves(first.select("file", "content")).union(leaves(only_second.select("file", nothing))))
    last = F.max("node").over(Window.partitionBy("file"))
    ends = one.withColumn("last", last).where("node < last").groupBy("file").agg(F.sort_array(F.collect_list("end")).alias("ends"))
    # the ends go to the files where these are read, unless there are too many for that
    sent = F.broadcast(ends) if one.count() <= MOST_SENT else ends
    only_first = one.select("file").distinct().join(second.select("file"), "file", "left_anti").join(ends, "file", "left")
    other = leaves(second.select("file", "content").join(sent, "file", "left").select("file", "content", "ends")) \
        .union(leaves(only_first.select("file", nothing, "ends")))
    trees = [[one], [scratch.store(other)]]
    most = trees[0][0].agg(F.coalesce(F.max("node"), F.lit(0))).first()[0]
    while most:
        for tree in trees:
            tree.append(scratch.store(_parents(tree[-1])))
        most //= FANOUT
    suspects = None
    for one, other in zip(*map(reversed, trees), strict=True):
        if suspects is not None:
            branch = suspects.select("file", F.col("node").alias("parent"))
            one, other = (t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(branch, ["file", "parent"], "left_semi")
                          for t in (one, other))
        suspects = one.alias("a").join(other.alias("b"), ["file", "node"]).where("a.hash <> b.hash")
    return suspects.select("file", "a.start", F.greatest("a.end", "b.end").alias("end"), F.coalesce("a.page_id", "b.page_id").alias("page_id"),
                           F.col("a.intact").alias("first_intact"), F.col("b.intact").alias("second_intact"))
