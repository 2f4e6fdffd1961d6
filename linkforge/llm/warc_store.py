"""WARC archives compressed with a shared Zstandard dictionary.

Every record is a Zstandard frame of its own, so readers can seek to it. Small
records compress badly alone; a dictionary trained on a sample of the records
makes up for that. It leads every archive in a skippable frame (magic number
0x184D2A5D, as in the WARC Zstandard convention), so each file can be read alone.

Spark's text sink writes the frames, with an empty skippable frame as the line
separator. So archives reach any file system that Spark reaches, and failed
tasks leave nothing behind.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.llm.sampling import sample_rows
from linkforge.session import checkpoint_dir

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame: magic number 0x184D2A50 and length 0.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 1 << 16
#: Records that the dictionary is trained on (about), and characters of each (at most).
SAMPLE_RECORDS = 1000
SAMPLE_CHARS = 4000
#: Records in one archive file, at most.
ARCHIVE_RECORDS = 10_000
LEVEL = 3

RECORDS = ("record_id bigint, record_type string, refers_to bigint, target_uri string, "
           "payload_digest string, payload_bytes bigint, payload binary")


def record(page: int | None, url: str | None, sha1: str, size: int, payload: bytes | None,
           refers_to: int | None, captured: str) -> bytes:
    """A response record, or a revisit record where there is no payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: {name(page)}",
            f"WARC-Date: {captured}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if payload is None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for these records; too few or too short ones give none."""
    if sum(map(len, samples)) < 20 * 1024 or len(samples) < 16:
        return b""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    return zstd.train_dictionary(size, samples, k=512, d=8).as_bytes()


def _frames(batches: Iterator[pa.RecordBatch], dictionary: bytes, captured: str) -> Iterator[pa.RecordBatch]:
    shared = zstd.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstd.ZstdCompressor(level=LEVEL, dict_data=shared)
    lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    written = 0
    for batch in batches:
        frames = []
        for row in zip(*(batch.column(i) for i in range(batch.num_columns))):
            if written % ARCHIVE_RECORDS == 0:
                frames.append(lead)
                written += 1
            frames.append(packer.compress(record(*(x.as_py() for x in row), captured)))
            written += 1
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit: int = 0, captured: datetime | None = None) -> None:
    """Archive every row of ``pages`` as a record in ``*.warc.zst`` files under ``path``, a new folder.

    Of equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest id is stored, and the others are revisit records that refer to it.
    A null payload is empty. Rows that repeat an id and payload are archived
    alike. ``captured`` is the date of all records, by default now.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.select("page", "url", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"), "payload")
    # Checkpointed, so that adaptive execution can split the rows of a payload with very many copies.
    first = (rows.filter(F.col("size") >= least_revisit).groupBy("sha1").agg(F.min("page").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
             .filter("_n > 1").select("sha1", "refers_to").checkpoint())
    again = F.col("refers_to").isNotNull() & ~F.col("page").eqNullSafe(F.col("refers_to"))
    decided = rows.join(first, "sha1", "left").select(
        "page", "url", "sha1", "size", F.when(~again, F.col("payload")).alias("payload"), F.when(again, F.col("refers_to")).alias("refers_to"))

    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    sample = sorted(sample_rows(pages, F.col(id_col), SAMPLE_RECORDS)
                    .select(F.col(url_col).cast("string").alias("url"), F.substring(F.col(payload_col).cast("string"), 1, SAMPLE_CHARS).alias("part"))
                    .dropna(subset=["part"]).collect(), key=lambda r: (r.part, r.url or ""))
    parts = [r.part.encode() for r in sample]
    dictionary = train_dictionary([record(i, r.url, hashlib.sha1(p).hexdigest(), len(p), p, None, date)
                                   for i, (r, p) in enumerate(zip(sample, parts))])
    (decided.mapInArrow(functools.partial(_frames, dictionary=dictionary, captured=date), "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for entry in files.listStatus(folder):
        if entry.getPath().getName().endswith(".txt"):
            files.rename(entry.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, entry.getPath().getName()[:-4] + ".warc.zst"))


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, in order. A payload that does not match its digest is an error."""
    magic, size = struct.unpack("<II", archive[:8]) if len(archive) >= 8 else (0, 0)
    shared = zstd.ZstdCompressionDict(archive[8:8 + size]) if magic == DICTIONARY_MAGIC and size else None
    stream = io.BufferedReader(zstd.ZstdDecompressor(dict_data=shared).stream_reader(archive, read_across_frames=True), 1 << 18)
    page = lambda uri: int(m[1]) if uri and (m := re.fullmatch(r"<urn:page:(-?\d+)>", uri)) else None
    while stream.readline():
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, stored = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
        if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        yield {"record_id": page(head["WARC-Record-ID"]), "record_type": head["WARC-Type"], "refers_to": page(head.get("WARC-Refers-To")),
               "target_uri": head["WARC-Target-URI"], "payload_digest": digest,
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if stored else None}


def _unpack(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0):
            rows, held = [], 0
            for r in read_records(archive.as_py()):
                rows.append({k: r[k] for k in schema.names})
                held += len(r["payload"] or b"") + 500
                if held > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; without ``payloads`` that
    column is left out, though payloads are still checked against their digests."""
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in RECORDS.split(", ")][:None if payloads else -1]
    schema = pa.schema([(n, kinds[k]) for n, k in fields])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path).select("content")
    return files.mapInArrow(functools.partial(_unpack, schema=schema), ", ".join(map(" ".join, fields)))
