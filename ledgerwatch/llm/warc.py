"""Write web pages as sharded WARC archives, the same bytes on every run, and read them back.

Pages are range-sorted by id into shards whose bounds follow from counts of all ids.  A shard rolls to
a new file once the current one has its compressed size.  Files are named by shard, written
under temporary names and renamed, so a task that runs again, or on another cluster, writes the same
files.  The write ends with a manifest of all its files, and readers take only what the latest lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, " \
          "record_type string, refers_to long"
# Records carry a fixed date: the pages have none, and the same pages must give the same bytes.
_DATE = "2000-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id, digest: str, turn: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}:{turn}')}>"


def _record(page_id, url: str | None, payload: bytes | None, size: int, digest: str, turn: int,
            refers_to: int | None) -> bytes:
    """One compressed record; a revisit has the HTTP head alone, with the full length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head + (payload or b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, turn),
        "WARC-Date": _DATE,
        "WARC-Target-URI": json.dumps(url)[1:-1] if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Refers-To": _record_id(refers_to, digest, 0) if refers_to is not None else None,
        "WARC-Profile": _REVISIT if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "X-Page-ID": page_id,
        "X-Refers-To-Page-ID": refers_to,
        "Content-Length": len(block),
    }
    text = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{text}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _shards(ids: DataFrame, shard_rows: int) -> tuple[int, DataFrame]:
    """A width, and ``(block, shard)`` for the blocks of that many ids that hold any (70,000 at most)."""
    low, high = ids.agg(F.min("page_id"), F.max("page_id")).first()
    width = ((high or 0) - (low or 0)) // 65_536 + 1
    counts = ids.filter("page_id is not null").groupBy(F.expr(f"page_id div {width}").alias("block")).count()
    before = F.sum("count").over(Window.orderBy("block")) - F.col("count")
    return width, counts.select("block", F.floor(before / shard_rows).alias("shard"))


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = 32 << 20, shard_rows: int = 10_000, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one WARC record per page under ``folder`` (a URI every executor can reach), and
    return the manifest: ``file``, ``records``, ``bytes``.  An empty table has an empty one.

    Of pages with equal payloads the one with the smallest id is stored in full, the others
    as revisits that refer to it.  A null page text is an empty payload.  Rows that repeat an
    id are records of their own; null ids come first and are never referred to unless
    all pages with that payload have none.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.unhex(F.sha1(payload)).alias("digest"), payload.alias("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    # Only the ids meet the digests' first pages; the payloads are moved once, by the sort.
    notes = rows.select("page_id", "digest").distinct().join(first, "digest").select(
        "page_id", F.lit(None).cast("string").alias("url"), "digest", F.lit(None).cast("binary").alias("payload"),
        "first")
    both = rows.withColumn("first", F.lit(None).cast("long")).unionByName(notes)
    width, shards = _shards(pages.select(F.col(id_col).cast("long").alias("page_id")), shard_rows)
    ordered = both.withColumn("block", F.expr(f"page_id div {width}")).join(F.broadcast(shards), "block", "left") \
        .select(*both.columns, F.coalesce("shard", F.lit(0)).alias("shard")).repartition("shard") \
        .sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")
    target = folder.rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done = None, []
        first, turn = None, 0
        for batch in batches:
            for page_id, url, digest, payload, note, shard in zip(*[c.to_pylist() for c in batch.columns]):
                if files is None or files.shard != shard:
                    done += files.close() if files else []
                    files = _Files(target, shard, roll_bytes)
                if payload is None:
                    first, turn = note, 0
                    continue
                refers_to = None if page_id == first and not turn else first
                name = base64.b32encode(digest).decode()
                body = payload if refers_to is None else None
                files.add(_record(page_id, url, body, len(payload), name, turn, refers_to))
                turn += 1
        done += files.close() if files else []
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()),
                                                          ("bytes", pa.int64())]))

    # A row without file tells readers of a write that has none.
    spark, written = pages.sparkSession, F.lit(time.time_ns()).alias("written")
    listed = ordered.mapInArrow(run, "file string, records long, bytes long").unionByName(
        spark.createDataFrame([(None, 0, 0)], "file string, records long, bytes long"))
    listed.select("*", written).write.mode("append").parquet(f"{target}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``records`` and ``bytes`` of the latest finished write."""
    writes = spark.read.schema("file string, records long, bytes long, written long").parquet(f"{folder.rstrip('/')}/manifest")
    latest = writes.agg(F.max("written")).first()[0]
    return writes.filter((F.col("written") == latest) & F.col("file").isNotNull()).drop("written")


class _Files:
    """The archives of one shard."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self.fs, self.folder = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else
                                                      f"file://{folder}")
        self.shard, self.roll, self.done = shard, roll_bytes, []
        self.buffer, self.records = io.BytesIO(), 0
        self.fs.create_dir(self.folder, recursive=True)

    def add(self, record: bytes) -> None:
        if self.records and self.buffer.tell() + len(record) > self.roll:
            self.finish()
        self.buffer.write(record)
        self.records += 1

    def put(self, name: str, data: bytes) -> None:
        temporary = f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        with self.fs.open_output_stream(temporary, compression=None) as out:
            out.write(data)
        self.fs.move(temporary, f"{self.folder}/{name}")

    def finish(self) -> None:
        if self.records:
            name = f"pages-{self.shard:05d}-{len(self.done):05d}.warc.gz"
            self.put(name, self.buffer.getvalue())
            self.done.append({"file": name, "records": self.records, "bytes": self.buffer.tell()})
        self.buffer, self.records = io.BytesIO(), 0

    def close(self) -> list[dict]:
        self.finish()
        return self.done


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives of the latest finished write to ``folder``.

    Payloads are checked against their digests; a revisit has no payload of its own."""
    paths = read_manifest(spark, folder).select(F.concat(F.lit(folder.rstrip("/") + "/"), "file").alias("path"), "records")
    files = paths.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path, expected in zip(*[c.to_pylist() for c in batch.columns]):
                system, at = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
                found, ready = 0, []
                with system.open_input_stream(at, compression=None) as raw, gzip.open(raw) as stream:
                    while row := _read_record(stream):
                        ready.append(row)
                        found += 1
                        if len(ready) == 500:
                            yield pa.RecordBatch.from_pylist(ready, schema)
                            ready = []
                if found != expected:
                    raise ValueError(f"{path} has {found} records, its manifest says {expected}")
                yield pa.RecordBatch.from_pylist(ready, schema)

    return files.mapInArrow(run, RECORDS)


def _read_record(stream) -> dict | None:
    if not stream.readline():
        return None
    fields = {}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(": ")
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    stream.read(4)
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(head.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    url = fields.get("WARC-Target-URI")
    return {"page_id": number("X-Page-ID"), "url": None if url is None else json.loads(f'"{url}"'),
            "payload": payload if response else None, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("X-Refers-To-Page-ID")}
