"""Web archives: writing WARC files and reading them back even where they are damaged.

Archives are written and read by the tasks themselves through Arrow's file
systems, so any shared folder will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed
from spamsift.session import run_dir
from spamsift.sources.tables import read_table

GZIP_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_BLOCK = 1 << 20
RECORD = ("path string, start long, end long, record_id string, record_type string, uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary, damage string")


def record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One response or, with ``refers_to``, a revisit record that leaves out the payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload)) + (b"" if refers_to else payload)
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id,
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s", "%20", uri)}
    if refers_to:
        fields |= {"WARC-Refers-To": refers_to,
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{sha1(http)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http + b"\r\n\r\n"


def sha1(data: bytes) -> str:
    """Base32 SHA-1, as archives note it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parsed(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The fields of the record at ``start`` and its end; ``ValueError`` if a check fails."""
    version, head_end = VERSION_LINE.match(data, start), data.find(b"\r\n\r\n", start)
    if not version or head_end < 0:
        raise ValueError("no record header")
    lines = data[version.end():head_end].decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record cut short")
    block = data[head_end + 4:end]
    if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{sha1(block)}":
        raise ValueError("block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    revisit = fields.get("warc-type") == "revisit"
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": int(length[1]) if revisit and length else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else sha1(payload),
            "payload": None if revisit else payload}, end + 4


class _Window:
    """A part of a file that moves forward; positions are those in the file."""

    def __init__(self, file):
        self.file, self.start, self.data, self.over = file, 0, b"", False

    def more(self) -> bool:
        block = b"" if self.over else self.file.read(max(_BLOCK, len(self.data)))
        self.over = not block
        self.data += block
        return bool(block)

    def drop(self, size: int) -> None:
        self.start, self.data = self.start + size, self.data[size:]


def _member(window: _Window) -> tuple[dict, int]:
    """The record in the gzip member, or the plain record, at the window's start, and its size in the file."""
    while len(window.data) < 16 and window.more():
        pass
    if window.data.startswith(GZIP_START):
        reader, parts, fed = zlib.decompressobj(31), [], 0
        while not reader.eof:
            if fed == len(window.data) and not window.more():
                raise ValueError("member cut short")
            parts.append(reader.decompress(window.data[fed:]))
            fed = len(window.data)
        found, end = parsed(text := b"".join(parts))
        if end != len(text):
            raise ValueError("member holds more than a record")
        return found, len(window.data) - len(reader.unused_data)
    while True:
        try:
            return parsed(window.data)
        except ValueError as error:
            waits = str(error) in ("record cut short", "no record header", "block digest differs")
            if not (waits and VERSION_LINE.match(window.data) and window.more()):
                raise


def salvage(file, path: str = "") -> Iterator[dict]:
    """All records of an archive that pass their checks, and the gaps between them.

    Where a check fails, the reader looks for the next place at which a gzip
    member or a version line begins a sound record.  The bytes up to there come
    as one row with ``damage``, the reason, and without a record.
    """
    window, gap, reason = _Window(file), None, None
    while window.data or window.more():
        try:
            found, size = _member(window)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, reason = window.start, str(error)
            first = 1
            while True:
                starts = [i for i in (window.data.find(GZIP_START, first), window.data.find(b"WARC/", first)) if i >= 0]
                if starts:
                    window.drop(min(starts))
                    break
                window.drop(max(1, len(window.data) - 4))
                first = 0  # what is left may be the beginning of a version line
                if not window.more():
                    window.drop(len(window.data))
                    break
            continue
        if gap is not None:
            yield {"path": path, "start": gap, "end": window.start, "damage": reason}
            gap = None
        yield {"path": path, "start": window.start, "end": window.start + size, **found}
        window.drop(size)
    if gap is not None:
        yield {"path": path, "start": gap, "end": window.start, "damage": reason}


def write_archives(df: DataFrame, folder: str, most_bytes: int = 1 << 28) -> DataFrame:
    """Write a record per row (record_id, uri, payload, digest, refers_to) and return the ``path`` of each archive.

    Records are gzip members.  A task begins a new file after ``most_bytes``.
    Each attempt of a task writes files of its own and only those of the
    attempt that succeeded are returned, so a retry never doubles a record.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, file, size = None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, size = store.open_output_stream(f"{root}/{name}", compression=None), 0
                member = gzip.compress(record(row.record_id, row.uri, bytes(row.payload), row.digest, row.refers_to), 4, mtime=0)
                file.write(member)
                size += len(member)
                if size >= most_bytes:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"]}, dtype=object)
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]}, dtype=object)

    return checkpointed(df.select("record_id", "uri", "payload", "digest", "refers_to").mapInPandas(write, "path string"))


def read_archives(paths: DataFrame) -> DataFrame:
    """The records and damaged gaps of the archives in column ``path``, each file read as a stream by one task.

    There are as many partitions as archives.  The number is set because tables
    of paths are so small that Spark would else merge them into one task.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for row in salvage(file, path):
                        rows.append(row)
                        size += row["end"] - row["start"]
                        if size > _BLOCK * 4:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    return paths.repartition(max(1, paths.count()), "path").mapInPandas(read, RECORD)


def revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``original``, the key of the page that holds an equal payload in full.

    That is the largest key of all equal payloads of ``least_bytes`` or more;
    the page itself and smaller payloads have none.
    """
    hashed = pages.withColumn("_sha1", F.sha1(payload))
    shared = hashed.where(F.octet_length(payload) >= least_bytes).groupBy(F.col("_sha1").alias("_shared")).agg(
        F.max(key).alias("original"), F.count("*").alias("_times")).where("_times > 1").drop("_times")
    joined = hashed.join(shared, hashed["_sha1"] == shared["_shared"], "left")
    own = F.when(F.col(key).eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    return joined.withColumn("original", own).withColumn("digest", base32("_sha1")).drop("_sha1", "_shared")


def base32(digits: str) -> Column:
    """Upper-case base32 of a SHA-1 in hexadecimal digits."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    bits = F.concat(*[F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 2), 40, "0") for i in range(4)])
    letters = [F.substring(alphabet, (F.conv(F.substring(bits, 1 + 5 * i, 5), 2, 10).cast("int") + 1), F.lit(1)) for i in range(32)]
    return F.concat(*letters)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write an archive record per page (page_id, url, html) and return the archives' paths.

    A null html is an empty payload, a null url an empty one.  Repeated rows get
    a record each, and all of them with the largest page_id hold the payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = revisits(pages.select("page_id", "url", payload.alias("payload")), "page_id", "payload")
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    return write_archives(rows.select(
        name.alias("record_id"), F.coalesce("url", F.lit("")).alias("uri"), "payload", "digest",
        F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")).alias("refers_to")), folder)


def page_records_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report what a reader of the archives finds for each."""
    paths = archive_pages(read_table(spark, data_dir, "pages"), run_dir(spark, "page_archives"))
    page = lambda name: F.nullif(F.regexp_extract(name, "<urn:page:(.*)>", 1), F.lit("")).cast("long")
    return read_archives(paths).where("damage is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
