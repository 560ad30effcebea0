"""Deterministic sharded WARC files from a table of pages, and reading them back.

Records are split into shards by ranges of their key, whose bounds come from a sample chosen
by hash, so the same pages give the same files on any cluster. Within a shard records are
sorted and files roll at a compressed size. A file is written under a temporary name and
renamed when complete; the manifest, written last, names the files that count. A task that
runs again writes the same bytes to the same name, and what stopped tasks left is removed.

Defined results: a null payload is empty; a null key sorts first and is left out of the
record and keeps its payload; equal payloads of at least ``min_shared`` bytes are stored once, under the smallest
key, and the others become revisit records (all rows with that smallest key keep the
payload); an empty table gives an empty manifest. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docgov.session import shared_root

MANIFEST = "file string, records bigint, bytes bigint, sha256 string, first_key bigint, last_key bigint"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Keys sampled for shard bounds, per shard.
SAMPLES = 40


def record_id(key: int | None, digest: str, repeat: int = 0) -> str:
    """A stable record id; ``repeat`` tells identical rows apart."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key}/{digest}/{repeat}').urn}>"


def record_bytes(key: int | None, url: str | None, payload: bytes | None, digest: str, size: int,
                 refers_to: int | None, repeat: int, date: str) -> bytes:
    """One WARC record; without a payload it revisits the record of ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = http + (payload or b"")
    name = record_id(key, digest, repeat)
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or name[1:-1])
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "X-Payload-Length": size,
    }
    if key is not None:
        headers["X-Page-Key"] = key
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to, digest),
                    "X-Refers-To-Key": refers_to}
    headers["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def deflated(data: bytes, level: int = 6) -> bytes:
    """One gzip member without a time stamp, so equal records give equal bytes."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark's names for S3 addresses are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


class ArchiveFile:
    """One archive being written: a temporary name, which tells the run, until it is complete."""

    def __init__(self, folder: str, name: str, run: str):
        self.files, path = located(folder)
        self.name, self.final = name, posixpath.join(path, name)
        self.temporary = posixpath.join(path, f"_{run}.{name}.{uuid.uuid4().hex}")
        self.out, self.digest = self.files.open_output_stream(self.temporary, compression=None), hashlib.sha256()
        self.records = self.size = 0
        self.keys: list[int | None] = [None, None]

    def add(self, member: bytes, key: int | None) -> None:
        self.out.write(member)
        self.digest.update(member)
        self.keys = [key if self.keys[0] is None else self.keys[0], key]
        self.records += 1
        self.size += len(member)

    def commit(self) -> dict:
        self.out.close()
        self.files.move(self.temporary, self.final)
        return dict(file=self.name, records=self.records, bytes=self.size, sha256=self.digest.hexdigest(),
                    first_key=self.keys[0], last_key=self.keys[1])


def shard_bounds(pages: DataFrame, shard_bytes: int) -> list[tuple[int, str]]:
    """Keys at which a new shard begins, evenly spaced among the pages whose keys hash lowest.

    The chosen keys are sorted and numbered in parallel; only the bounds, one for each shard, are collected.
    """
    size, keys = pages.agg(F.sum("size"), F.count("key")).first()
    shards = 1 + (size or 0) // shard_bytes
    if shards == 1 or not keys:
        return []
    lowest = int(2 ** 64 * min(1.0, SAMPLES * shards / keys)) - 2 ** 63
    chosen = pages.where(F.col("key").isNotNull() & (F.xxhash64("key", "digest") <= min(lowest, 2 ** 63 - 1)))
    ids = chosen.select("key", "digest").distinct().orderBy("key", "digest").withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()  # the id holds a row's part and its number in there
    parts = ids.groupBy(F.shiftright("id", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    place = F.col("before") + F.col("id").bitwiseAND(2 ** 33 - 1)
    begins = F.floor(place * shards / F.col("all")) > F.floor((place - 1) * shards / F.col("all"))
    found = ids.join(F.broadcast(before), F.shiftright("id", 33) == F.col("part")).where((place > 0) & begins)
    return sorted((r.key, r.digest) for r in found.select("key", "digest").collect())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "2024-01-01T00:00:00Z", min_shared: int = 100,
                   file_bytes: int = 256 << 20, shard_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` under ``folder`` (new, on storage that all executors share); returns the manifest.

    ``shard_bytes`` of payload make a shard, the work of one task; files hold about
    ``file_bytes`` compressed. ``date`` stands in every record, so that runs agree.
    """
    spark, run = pages.sparkSession, uuid.uuid4().hex
    shared_root(spark)
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("key"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    narrow = rows.select("key", "digest", "size")
    shared = narrow.where(F.col("size") >= min_shared).groupBy("digest").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    bounds = shard_bounds(narrow, shard_bytes)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(t, 1) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array([0 if k is None else bisect_right(bounds, (k, d))
                         for k, d in zip(keys.to_pylist(), digests.to_pylist())], pa.int32())

    revisit = F.col("first") != F.col("key")
    records = (rows.withColumn("packed", packed("payload")).drop("payload").join(shared, "digest", "left")
               .select("key", "url", "digest", "size", F.when(revisit, F.col("first")).alias("refers_to"),
                       F.when(~F.coalesce(revisit, F.lit(False)), F.col("packed")).alias("packed"),
                       shard_of("key", "digest").alias("shard")))
    location, path = located(folder)
    location.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()),
                            ("sha256", pa.string()), ("first_key", pa.int64()), ("last_key", pa.int64())])
        out: ArchiveFile | None = None
        shard, number, last, repeat = -1, 0, None, 0
        for batch in batches:
            for r in batch.to_pylist():
                if out and (r["shard"] != shard or out.size >= file_bytes):
                    yield pa.RecordBatch.from_pylist([out.commit()], schema)
                    out = None
                if not out:
                    number = number + 1 if r["shard"] == shard else 0
                    shard = r["shard"]
                    out = ArchiveFile(folder, f"pages-{shard:06d}-{number:04d}.warc.gz", run)
                repeat = repeat + 1 if last == (r["key"], r["digest"]) else 0
                last = r["key"], r["digest"]
                body = zlib.decompress(r["packed"]) if r["packed"] is not None else None
                out.add(deflated(record_bytes(r["key"], r["url"], body, r["digest"], r["size"], r["refers_to"], repeat,
                                              date)), r["key"])
        if out:
            yield pa.RecordBatch.from_pylist([out.commit()], schema)

    (records.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "key", "digest", "url")
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    for left in location.get_file_info(fs.FileSelector(path)):
        if left.base_name.startswith(f"_{run}."):  # of a task of this run that was stopped
            location.delete_file(left.path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(stream: pa.NativeFile, block: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one gzip member each."""
    data = stream.read(block)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise ValueError("archive ends inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data or (b"" if unpack.eof else stream.read(block))
        yield b"".join(parts)
        data = data or stream.read(block)


def parsed(record: bytes) -> dict:
    """Fields of a record; size and digest of a stored payload are taken from the payload itself."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(headers["Content-Length"])]
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    stored = headers["WARC-Type"] == "response"
    payload = block.partition(b"\r\n\r\n")[2] if stored else None
    key, refers_to = headers.get("X-Page-Key"), headers.get("X-Refers-To-Key")
    return {
        "page_id": int(key) if key else None, "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
        "refers_to": int(refers_to) if refers_to else None,
        "payload_bytes": len(payload) if stored else int(headers["X-Payload-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else headers["WARC-Payload-Digest"][7:],
        "payload": payload,
    }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, batch_rows: int = 200) -> DataFrame:
    """One row per record of the files that the manifest names."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        files, path = located(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(posixpath.join(path, name), compression=None) as stream:
                    for record in members(stream):
                        rows.append(parsed(record) | ({} if with_payload else {"payload": None}))
                        if len(rows) == batch_rows:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    names = read_manifest(spark, folder).select("file")
    return names.repartition(max(1, names.count()), "file").mapInArrow(read, RECORD)
