"""Read and write WARC web archives (ISO 28500) with one gzip member per record."""

import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import algorithms_guaranteed, new, sha1
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitrisk.errors import InputError
from visitrisk.llm.tables import deduplicate_by_key, workspace
from visitrisk.operators.joins import lookup_join
from visitrisk.session import ship_library
from visitrisk.sources.files import SharedPath
from visitrisk.sources.scratch import write_table

RECORD_SCHEMA = (
    "archive string, offset bigint, compressed_bytes bigint, record_type string, record_id string, "
    "refers_to string, url string, headers map<string, string>, payload binary, "
    "payload_digest string, fault string"
)
MIN_REVISIT_BYTES = 1000
# Cap the decompressed size well below Spark's row size limit so a decompression bomb cannot fail the job.
MAX_RECORD_BYTES = 2**30

_READ_BYTES = 2**16
_BATCH_BYTES = 2**22
_ROWS_PER_STEP = 256
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Characters that may appear unescaped in a URI.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a WARC record per ``page_id``, ``url`` and ``html`` row to a new folder and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is
    the response and the others are revisit records. The id is stored in the ``Page-Id`` header. Null html
    becomes an empty payload and a missing url becomes ``about:blank``. Rows without an id are skipped,
    pages are deduplicated by id, other columns are ignored, and empty input produces no archives.

    Each task writes one archive to a hidden temporary file and renames it on completion, so a retried
    task overwrites only its own output.
    """
    spark = pages.sparkSession
    target = SharedPath(spark, folder)
    if target.names():
        raise InputError(f"Archives need a new or empty folder: {folder}")
    ship_library(spark)
    payload = coalesce(col("html"), lit("")).cast("binary")
    captures = deduplicate_by_key(pages, "page_id", "html", "url").select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    with workspace(spark) as materialize:
        originals = materialize(
            captures.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        records = lookup_join(captures, originals, ["digest"], "left").select(
            *captures.columns,
            _make_record_id("page_id").alias("record_id"),
            when(col("original") != col("page_id"), _make_record_id("original")).alias(
                "refers_to"
            ),
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        manifest = records.mapInArrow(
            partial(_write, target.uri(), date), "archive string, records bigint"
        )
        return write_table(manifest, f"{folder}/manifest")


def read_archives(
    spark: SparkSession, location: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``location`` into one row per record; see ``RECORD_SCHEMA``.

    Spark assigns files to partitions by size and each is streamed sequentially, so a task holds only a few
    records at a time. ``headers`` has lowercase keys. ``payload`` is the block without its HTTP
    header and ``payload_digest`` is its hex SHA-1; a revisit has an empty payload and no digest.

    ``fault`` is null for a valid record. Otherwise it is ``gzip`` (corrupt, truncated or too large),
    ``framing`` (the member is not a single record matching its Content-Length), ``block_digest`` or
    ``payload_digest``. Reading resumes at the next gzip member.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            file_system, path = _resolve_file_system(archive)
            records, buffered_bytes = [], 0
            with file_system.open_input_file(path) as stream:
                for offset, end, content in _iter_gzip_members(
                    stream, max_record_bytes
                ):
                    metadata = {
                        "archive": archive,
                        "offset": offset,
                        "compressed_bytes": end - offset,
                    }
                    records.append(metadata | _parse_record(content))
                    buffered_bytes += len(content or b"") + len(archive)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.load(location, "binaryFile", pathGlobFilter="*.warc.gz")
    return files.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each record's payload.

    Non-revisit records resolve to themselves. The struct is null if the referenced record is missing.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).withColumn("original", struct(*columns))
    originals_by_id = originals.groupBy(col("record_id").alias("refers_to")).agg(
        F.max("original").alias("original")
    )
    return originals.unionByName(
        lookup_join(records.where(is_revisit), originals_by_id, ["refers_to"], "left")
    )


def _make_record_id(page_id_col: str) -> Column:
    """Build a deterministic UUID from page id and payload digest, so revisits can reference records across tasks."""
    id_hash = md5(concat_ws(" ", page_id_col, "digest"))
    return regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    scheme, path = location.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _write(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task, (file_system, path), record_count = (
        TaskContext.get(),
        _resolve_file_system(folder),
        0,
    )
    name = f"part-{task.partitionId():06}.warc.gz"
    temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), _ROWS_PER_STEP):
                for page in batch.slice(start, _ROWS_PER_STEP).to_pylist():
                    archive.write(
                        zlib.compress(
                            _serialize_record(page, date), level=3, wbits=_GZIP_WINDOW
                        )
                    )
            record_count += len(batch)
    file_system.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [record_count]})


def _serialize_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    block = _HTTP_HEADER % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "Page-Id": page["page_id"],
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": page["refers_to"]}
            if is_revisit
            else {}
        ),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _iter_gzip_members(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield each gzip member's start offset, end offset and content (None if it cannot be decompressed)."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        content, buffer = _decompress_member(stream, buffer, max_bytes)
        if content is None:
            buffer = _skip_to_member(stream, offset + 1)
        end = stream.tell() - len(buffer)
        yield offset, end, content
        offset = end


def _decompress_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes | None, bytes]:
    """Decompress the member that starts in ``buffer``; return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while buffer:
        try:
            content += decompressor.decompress(buffer, max_bytes + 1 - len(content))
        except zlib.error:
            break
        if len(content) > max_bytes:
            break
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        buffer = stream.read(_READ_BYTES)
    return None, b""


def _skip_to_member(stream: BinaryIO, position: int) -> bytes:
    """Scan from ``position`` and return the buffered bytes starting at the next gzip header, if any."""
    stream.seek(position)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[-len(_GZIP_MAGIC) :] + chunk
        if (header_offset := window.find(_GZIP_MAGIC)) >= 0:
            return window[header_offset:]
    return b""


def _parse_record(content: bytes | None) -> dict:
    if content is None:
        return {"fault": "gzip"}
    raw_header, _, body = content.partition(_BLANK_LINE)
    version, *lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    declared_length = headers.get("content-length", "")
    length = (
        int(declared_length)
        if declared_length.isdecimal() and len(declared_length) < 20
        else len(body)
    )
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        return record | {"fault": "framing"}

    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    record["payload"] = payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if record["record_type"] != "revisit":
        record["payload_digest"] = sha1(payload).hexdigest()
        if _is_digest_mismatch(headers.get("warc-payload-digest", ""), payload):
            record["fault"] = "payload_digest"
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        record["fault"] = "block_digest"
    return record


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a base32 or hex ``algorithm:value`` digest mismatches; False if missing or unsupported."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in algorithms_guaranteed or algorithm.startswith("shake"):
        return False
    digest = new(algorithm, content).digest()
    return value.rstrip("=") not in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )
