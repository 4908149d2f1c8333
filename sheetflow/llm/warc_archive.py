"""Web archives as ``.warc.zst``: dictionary-compressed records, repeats as revisits.

Each archive file starts with a skippable frame that holds the file's Zstandard dictionary,
itself compressed.  Then every record is a frame of its own, so a reader can start at any
record once it has the dictionary.  The dictionary is built from the file's first records, up to
``SAMPLE`` bytes of them; it decides how small the file gets, not what it holds.

Of records with equal payloads of at least ``least`` bytes, the one with the largest id is a
response and the others are revisits, which refer to it and hold no payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetflow.llm.storage import store
from sheetflow.session import new_run_dir, ship_package

SKIPPABLE = 0x184D2A5D
SAMPLE = 4 << 20
DICTIONARY = 64 << 10
#: Record bytes after which a task starts its next archive file.
FILE_BYTES = 32 << 20
#: Compressed bytes read at a time.
STEP = 16 << 10


def record(page_id: int, url: str, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload and names the record that has it."""
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}",
             f"X-Payload-Length: {size}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    lines += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parsed(content: bytes) -> dict[str, str | bytes]:
    """The named fields and the ``payload`` of one record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields: dict[str, str | bytes] = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return {**fields, "payload": rest[:int(fields["Content-Length"])]}


def trained(samples: list[bytes]) -> bytes:
    """A dictionary from ``samples``; their own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY:]


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary frame, then one frame for each record."""
    held, size = [], 0
    for one in records:
        held.append(one)
        size += len(one)
        if size >= SAMPLE:
            break
    words = trained(held)
    packed = zstandard.compress(words)
    yield struct.pack("<II", SKIPPABLE, len(packed)) + packed
    codec = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), level=3)
    for part in (held, records):
        for one in part:
            yield codec.compress(one)


def read_records(content: bytes) -> Iterator[bytes]:
    """The records of one archive file."""
    magic, size = struct.unpack("<II", content[:8])
    if magic != SKIPPABLE:
        raise ValueError("the archive does not start with a dictionary frame")
    words = zstandard.decompress(content[8:8 + size])
    codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))
    at = 8 + size
    while at < len(content):
        one, parts = codec.decompressobj(), []
        while not one.eof:
            step = content[at:at + STEP]
            if not step:
                raise ValueError("the archive ends within a record")
            parts.append(one.decompress(step))
            at += len(step)
        at -= len(one.unused_data)
        yield b"".join(parts)


def _written(folder: str) -> Callable:
    """Writes the records of a task to files, each of which gets its name when it is complete."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        records = (record(row["page_id"], row["url"] or "", row["html"].encode(), row["digest"], row["size"],
                          row["refers_to"]) for batch in batches for row in batch.to_pylist())
        first = next(records, None)
        if first is not None:
            files.create_dir(path, recursive=True)
        while first is not None:
            name, count = uuid.uuid4().hex, 0

            def of_this_file(one: bytes) -> Iterator[bytes]:
                nonlocal count
                size = 0
                while one is not None:
                    count += 1
                    size += len(one)
                    yield one
                    one = next(records, None) if size < FILE_BYTES else None

            with files.open_output_stream(f"{path}/_{name}.part", compression=None) as out:
                for frame in frames(of_this_file(first)):
                    out.write(frame)
            files.move(f"{path}/_{name}.part", f"{path}/{name}.warc.zst")
            yield pa.record_batch({"file": [f"{name}.warc.zst"], "records": [count]})
            first = next(records, None)
    return task


def archive(pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Writes ``pages`` (``page_id, url, html``) as archive files; returns ``file, records``.

    Only files in the result belong to the archive: a task that runs twice leaves a second file
    that is not listed.  Null html is empty.  Where several rows have the largest page_id of
    their payload, one of them is the response.
    """
    text = F.coalesce("html", F.lit(""))
    size = F.octet_length(text).cast("long")
    numbered = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", text.alias("html"),
                            F.sha1(text.cast("binary")).alias("digest"), size.alias("size"))
    heads = (numbered.where(F.col("size") >= least).groupBy("digest")
             .agg(F.max(F.struct("page_id", "row")).alias("head"), F.count("*").alias("n")).where("n > 1")
             .select("digest", F.col("head.page_id").alias("refers_to"), F.col("head.row").alias("head_row")))
    revisits = (numbered.select("row", "digest").join(heads, "digest").where("row != head_row")
                .select("row", "refers_to"))
    return store(numbered.join(revisits, "row", "left").drop("row")
                 .mapInArrow(_written(folder), "file string, records long"), "archive-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(name.rpartition(":")[2].rstrip(">")) if name else None
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for one in read_records(content.as_py()):
                r = parsed(one)
                page = r["WARC-Record-ID"]
                rows.append((None if page == "<urn:page:None>" else number(page), r["WARC-Target-URI"], r["WARC-Type"],
                             number(r.get("WARC-Refers-To")), r["WARC-Payload-Digest"].removeprefix("sha1:"),
                             int(r["X-Payload-Length"]), r["payload"]))
                if len(rows) == 500:
                    yield _records(rows)
                    rows = []
            yield _records(rows)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds.values())],
                           list(kinds))


def read_archive(folder: str, files: DataFrame) -> DataFrame:
    """The records of the archive files that ``files`` lists."""
    stored = files.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    listed = stored.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(files, "file", "left_semi")
    return listed.select("content").mapInArrow(_read, (
        "page_id long, url string, record_type string, refers_to long, payload_digest string, "
        "payload_bytes long, payload binary"))


def warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to an archive and returns what its records say."""
    ship_package(spark)
    folder = new_run_dir(spark, "archive")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files = archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    if files.isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    return read_archive(folder, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
