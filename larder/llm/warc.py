"""Web archives (WARC 1.1) of raw pages, compressed record by record with a shared dictionary.

Each archive starts with a skippable frame that holds a Zstandard dictionary
built from its own first records; every record follows as a frame of its own,
so it can be read alone.  Pages with equal payloads are stored once: the page
with the largest id as a response, the others as revisits that refer to it.

Every task writes one archive under a fresh name and reports it in a manifest
table.  Only archives in the manifest are read, so what a lost or repeated task
leaves behind is never seen.  Archives are opened with Arrow's file systems
(local and shared folders, HDFS, S3, GCS).

A null payload is empty.  Rows of equal page_id and payload are responses
alike.  A null page_id counts as smaller than any other.
"""

from __future__ import annotations

import base64
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read, slices, stored
from larder.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20  # records of an archive that its dictionary is built from
LEVEL = 3
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "<urn:page:%s>"


def with_responses(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, digest, response``: the page that stores the payload, null if this one does."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (pages.select("page_id", F.sha1(payload).alias("same"), F.octet_length(payload).alias("n")).where(F.col("n") >= min_bytes)
                .groupBy("same").agg(F.max("page_id").alias("largest"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    return (rows.join(repeated, F.col("digest") == F.col("same"), "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")).alias("response")))


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    payload, revisit = page["payload"], page["response"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Date", date),
              ("WARC-Record-ID", _RECORD % ("" if page["page_id"] is None else page["page_id"])),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if page["url"]:
        fields.append(("WARC-Target-URI", re.sub("[\\x00-\\x20\\x7f]", lambda m: "%%%02X" % ord(m[0]), page["url"])))
    if revisit:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", _RECORD % page["response"])]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on ``records``, or made of them as they are where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:16384] for r in records], k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], file) -> int:
    """Writes the records to an open file and returns their number."""
    first, size, count = [], 0, 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return 0
    dictionary = build_dictionary(first)
    content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    file.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    for count, r in enumerate(chain(first, records), 1):
        file.write(compressor.compress(r))
    return count


def read_archive(file) -> Iterator[dict]:
    """The records of an open archive, one at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive has no leading dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(file.read(size)))
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        yield {"fields": fields, "payload": payload, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archives of ``pages`` below ``folder``, and their manifest: ``path, records``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as file:
            records = write_archive((record(page, date) for batch in slices(batches) for page in batch.to_pylist()), file)
        if records:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return stored(with_responses(pages, min_bytes).mapInArrow(write, "path string, records long"), "archive_manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the archives: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``."""
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for path in chain.from_iterable(b.column("path").to_pylist() for b in batches):
            files, name = pa.fs.FileSystem.from_uri(path)
            with files.open_input_stream(name, compression=None) as file:
                part = []
                for r in read_archive(file):
                    f = r["fields"]
                    part.append({"page_id": page(f["WARC-Record-ID"]), "url": f.get("WARC-Target-URI"), "record_type": f["WARC-Type"], "refers_to": page(f.get("WARC-Refers-To")),
                                 "payload_digest": f["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": r["payload_bytes"], "payload": r["payload"]})
                    if len(part) == 512:
                        yield pa.RecordBatch.from_pylist(part, schema)
                        part = []
                yield pa.RecordBatch.from_pylist(part, schema)

    archives = max(1, manifest.count())
    # One task for each archive: the paths are few and short, the archives aren't.
    spread = manifest.repartitionByRange(archives, "path") if archives > 1 else manifest
    return spread.mapInArrow(rows, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive has it, after writing the pages and reading them back."""
    found = read_archives(write_archives(read(spark, folder, "pages"), run_dir(spark, "archives")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
