"""Write pages as WARC archives, the same bytes in every run, and read them back.

Pages are sorted by id and cut into shards by an exact running total of their sizes, so
shard borders depend on the data alone. A task writes its shards record by record, each
a gzip member of its own, and starts a new file when the compressed size reaches the
limit. A file gets its final name only when it is complete; a task that runs twice writes
equal bytes under equal names. The manifest, written last, lists the files that count.

Pages with equal payloads are stored once: the page with the largest id holds the payload,
the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.llm.ordering import with_total_before
from shelfsense.session import work_dir

MANIFEST = "file string, shard long, records long, bytes long, sha256 string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = "ffffffffffff"


def record_id(page_id: int | None) -> str:
    """A version 8 UUID that spells the page id; its last part marks a page without one."""
    h = f"{(page_id or 0) & (2**64 - 1):016x}"
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-8{h[12:15]}-8{h[15]}00-{NO_ID if page_id is None else '0' * 12}>"


def page_of(record: str) -> int | None:
    """The page id that :func:`record_id` spelled."""
    h = record.strip("<>").removeprefix("urn:uuid:").replace("-", "")
    n = int(h[:12] + h[13:16] + h[17], 16)
    return None if h.endswith(NO_ID) else n - 2**64 * (n >= 2**63)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response or revisit record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        # Line breaks would end the header; a URI spells them in percent form.
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(refers_to)}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", 6, mtime=0)


def decode_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Rows of :data:`RECORD` from an archive; raises ``ValueError`` when a digest is wrong."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if head["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}" or not revisit and sha1_base32(payload) != digest:
            raise ValueError(f"wrong digest in record {head['WARC-Record-ID']}")
        yield (
            page_of(head["WARC-Record-ID"]), head["WARC-Target-URI"] or None, size, digest, head["WARC-Type"],
            page_of(head["WARC-Refers-To"]) if revisit else None, None if revisit else payload.decode(),
        )


class ArchiveFile:
    """An archive under a temporary name, renamed when it is complete."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.name = shard, f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.temporary = posixpath.join(self.folder, f"_{self.name}.{uuid.uuid4().hex}")
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.digest.update(record)
        self.records += 1
        self.bytes += len(record)

    def commit(self) -> dict:
        self.out.close()
        self.store.move(self.temporary, posixpath.join(self.folder, self.name))
        return {"file": self.name, "shard": self.shard, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def shard_borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest page id of every shard but the first: one number for each ``shard_bytes`` of payload."""
    sized = pages.groupBy("page_id").agg(F.sum(F.col("size") + 500).alias("size"))
    placed = with_total_before(sized, [], "page_id", "size").select("page_id", F.floor(F.col("before") / shard_bytes).alias("shard"))
    firsts = placed.filter("page_id is not null").groupBy("shard").agg(F.min("page_id").alias("first")).orderBy("shard")
    return np.array([r.first for r in firsts.collect()][1:], np.int64)


def repeated_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Page id, digest and ``refers_to`` of the pages whose payload another one holds."""
    sized = pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest", "page_id").agg(F.count(F.lit(1)).alias("copies"))
    holders = sized.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    return sized.join(holders, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to")


def write_archives(
    pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, shard_bytes: int = 1 << 30, roll_bytes: int = 128 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder`` and return the manifest.

    Null html is an empty payload. Repeated rows become repeated records. An empty table
    gives an empty manifest. ``folder`` is any URI that pyarrow opens on the executors. Payloads
    are shuffled once; notes on which of them repeat travel ahead of their pages.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    borders = shard_borders(pages, shard_bytes)

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, page_id, "right"))

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file, number, repeated, holder = None, 0, None, None
        for batch in batches:
            for shard, page_id, digest, body, url, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if body is None:
                    repeated, holder = (page_id, digest), refers_to
                    continue
                if open_file and (open_file.shard != shard or open_file.bytes >= roll_bytes):
                    number = number + 1 if open_file.shard == shard else 0
                    yield pa.RecordBatch.from_pylist([open_file.commit()])
                    open_file = None
                open_file = open_file or ArchiveFile(folder, shard, number)
                open_file.add(encode_record(page_id, url, body.encode(), holder if repeated == (page_id, digest) else None, date))
        if open_file:
            yield pa.RecordBatch.from_pylist([open_file.commit()])

    columns = ["page_id", "digest", "html", "url", "refers_to"]
    notes = repeated_payloads(pages, min_revisit_bytes).withColumns({c: F.lit(None).cast("string") for c in ("html", "url")})
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).select(columns).union(notes.select(columns))
    placed = rows.select(shard_of(F.coalesce("page_id", F.lit(-(2**63)))).alias("shard"), *columns).repartition("shard")
    ordered = placed.sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url")
    files = ordered.mapInArrow(write, MANIFEST)
    files.write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives that the manifest in ``folder`` lists."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [c.strip() for c in RECORD.split(",")]
        kinds = [(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in names]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(posixpath.join(path, name), compression=None) as raw:
                    rows: list[tuple] = []
                    held = 0
                    for row in decode_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        rows.append(row)
                        held += row[2]
                        if held > 8 << 20 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])

    files = spark.read.parquet(f"{folder}/_manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each record holds."""
    target = work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target, shard_bytes=32 << 20, roll_bytes=4 << 20)
    return read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
