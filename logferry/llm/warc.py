"""Read and write web archives (WARC 1.1) as `.warc.zst` files with a Zstandard dictionary.

Each file starts with a skippable frame containing the dictionary. Each record is a separate frame,
which allows random access by offset, while the dictionary captures content shared between pages.

Spark builds the records and writes the files, so any file system it supports will work and failed
tasks leave no partial output. Its text writer requires a separator after each row, so we use an
empty skippable frame, which the format requires readers to ignore.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logferry.frames import repartition_if_small
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize

# Magic numbers for a generic skippable frame and for the dictionary frame.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"  # Magic number and frame content size.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE_SUFFIX = ".warc.zst"

_HEADER_BYTES = 400  # Approximate record size, excluding the URL and payload.
_MIN_SAMPLES = 16  # The trainer rejects fewer samples, so we pad with empty records.
_ROWS_PER_BATCH = 256
_READ_BYTES = 2**14

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    sample_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `output_dir`, which must not exist.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes the response record and the others become revisit records. Dictionary training needs
    complete records in a single process, so records are sampled by hash, regardless of length,
    until they total `sample_bytes` or the input is exhausted. The last record is not truncated, so
    the sample may exceed that limit.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Rows tied for the
    smallest ID are all responses, and duplicate rows produce identical records. A row with a null
    ID becomes a revisit if a row with the same payload has an ID. Other columns are ignored, and
    empty input produces no records.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256 instead of the record's digest.
    rows = repartition_if_small(rows, "page_id", "url").withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    )
    by_content = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    ).alias("original")
    duplicates = (
        by_content.agg(first_page, F.count("*").alias("n")).where("n > 1").drop("n")
    )
    originals = materialize(duplicates, "originals")
    records = join_lookup(rows, originals, "content", "left").drop("content")

    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = _train_dictionary(rows, date, sample_bytes, dictionary_bytes)
    compress = partial(_compress_records, dictionary, date, level, records_per_file)
    frames = records.mapInArrow(compress, "frame binary").select(
        F.col("frame").cast("string")
    )
    separator = struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE, 0).decode("ascii")
    writer = frames.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="none", lineSep=separator)
    _rename_archive_files(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records in `input_dir`, with their file, offset and length.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, which
    don't store it. Reading fails if a response's payload doesn't match its digest.
    """
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter=f"*{_ARCHIVE_SUFFIX}"
    )
    return files.select("path", "content").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _train_dictionary(
    df: DataFrame, date: str, sample_bytes: int, dictionary_bytes: int
) -> bytes:
    records = [
        _serialize_record(date, p.page_id, p.url, p.payload)
        for p in _sample_pages(df, sample_bytes)
    ]
    records += [
        _serialize_record(date, n, None, b"")
        for n in range(_MIN_SAMPLES - len(records))
    ]
    # Train on all records. By default, the trainer holds out a quarter for parameter tuning.
    return zstandard.train_dictionary(
        dictionary_bytes, records, k=1024, d=8, split_point=1.0
    ).as_bytes()


def _sample_pages(df: DataFrame, target_bytes: int) -> list[Row]:
    """Sample distinct, untruncated pages in hash order until their records total `target_bytes`."""
    columns = "page_id", "url", "payload"
    pages = df.select(F.xxhash64(*columns).alias("lot"), *columns)
    max_rows = (
        target_bytes // _HEADER_BYTES + 1
    )  # Reaches the target even if all pages are empty.
    # Downsample first so that each partition doesn't send its own top `max_rows` rows.
    candidates = pages.where(F.col("lot") % max(df.count() // (4 * max_rows), 1) == 0)
    size = F.length("payload") + F.zeroifnull(F.octet_length("url")) + _HEADER_BYTES
    sizes = candidates.select("lot", size).distinct().orderBy("lot").limit(max_rows)

    max_hash, total_bytes = None, 0
    for row_hash, record_bytes in sizes.collect():
        if total_bytes >= target_bytes:
            break
        max_hash = row_hash
        total_bytes = total_bytes + record_bytes
    sample = candidates.where(F.col("lot") <= max_hash).distinct()
    return sorted(sample.collect(), key=lambda page: page.lot)


def _escape_uri(url: str | None) -> str:
    """Percent-encode the characters of a URL that are not allowed in a header line."""
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), url or "about:blank")


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def build_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{_escape_uri(url)} {page_id} {date} {digest}').urn}>"

    is_revisit = original is not None and original["page_id"] != page_id
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(**original),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _compress_records(
    dictionary: bytes,
    date: str,
    level: int,
    per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress each record into a frame, prepending the dictionary to each file's first record."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level, compression_dict, write_checksum=True)
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY, len(dictionary)) + dictionary
    )
    record_counter = count()
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            frames = []
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                frame = compressor.compress(_serialize_record(date, **page))
                frames.append(
                    frame
                    if next(record_counter) % per_file
                    else dictionary_frame + frame
                )
            yield pa.record_batch({"frame": frames})


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the output files to `.warc.zst`, since the text writer's suffix isn't configurable."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(output_dir)):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            archive_path = hadoop_path(
                output_dir, name.removesuffix(".txt") + _ARCHIVE_SUFFIX
            )
            if not fs.rename(status.getPath(), archive_path):
                raise OSError(f"Could not rename {name} in {output_dir}")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = []
    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, length, record in _iter_frames(
                memoryview(content.as_buffer()).cast("B")
            ):
                if parsed := _parse_record(record):
                    records.append(
                        parsed | {"file": file, "offset": offset, "length": length}
                    )
                if len(records) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records = []
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_frames(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each non-skippable frame in a file."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(data):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, offset)
        if magic & ~0xF == _SKIPPABLE:
            end = offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + size
            if magic == _DICTIONARY:
                dictionary = bytes(data[end - size : end])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
        else:
            stream = decompressor.decompressobj()
            parts = []
            end = offset
            while not stream.eof:
                if not (chunk := data[end : end + _READ_BYTES]):
                    raise ValueError(f"The record at offset {offset} is cut off")
                parts.append(stream.decompress(chunk))
                end += len(chunk)
            end -= len(stream.unused_data)
            yield offset, end - offset, b"".join(parts)
        offset = end


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields (with lowercase names) and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    fields, body = _parse_headers(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(body[: int(fields["content-length"])])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    if is_response:
        expected_digest = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if len(expected_digest) == len(digest) and expected_digest != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} doesn't match its digest"
            )

    def parse_int(value: str | None) -> int | None:
        return None if value is None else int(value)

    return {
        "page_id": parse_int(fields.get("page-id")),
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": parse_int(fields.get("refers-to-page-id")),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload)
            if is_response
            else parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
    }
