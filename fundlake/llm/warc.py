"""Make gzipped WARC files seekable, and read them in parallel using their indexes.

An archive compressed as one gzip stream can only be read sequentially. Normalising decompresses it
once and writes each record as a separate gzip member, with a sidecar index of member offsets. The
result decompresses to the same records, and any range of records can be read independently.

Tasks stream the files through PyArrow's file systems: mounted directories, HDFS, S3 and so on.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from fundlake.errors import FundlakeError
from fundlake.operators.frames import lookup
from fundlake.runtime import checkpoint, register_pickle_by_value
from fundlake.sources import files

register_pickle_by_value(__name__)

INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string"
)
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def normalise_archives(
    spark: SparkSession, source: str, target_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the gzipped archives in ``source`` to a new ``target_dir``, one member per record.

    Each archive gets a JSON Lines sidecar index with each record's ``archive``, ``offset``,
    ``length``, ``record_type`` and ``url``. Archives are processed in parallel, one record in
    memory at a time. Files are renamed into place when complete, so a failed task leaves no partial
    archive. Returns one row per file: ``source``, ``archive``, ``records`` count and ``damage``.

    For a truncated or corrupt stream, records before the error are kept and ``damage`` holds the
    error message. Multi-member input is accepted, and empty input produces an empty archive.
    """
    if files.exists(spark, target_dir):
        raise FundlakeError(f"{target_dir} exists already")
    target_dir = files.make_folder(spark, target_dir)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(path, target_dir, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths_df = spark.read.format("binaryFile").load(source).select("path")
    return checkpoint(
        paths_df.mapInArrow(normalise_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all sidecar indexes in a directory of normalised archives."""
    return spark.read.json(
        archive_dir, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records listed in ``index_df``. Filter the index first to read a subset.

    Returns ``archive``, ``offset``, ``headers`` (keyed by lowercase name) and ``payload`` (the
    content block without any HTTP header), plus ``record_id``, ``record_type``, ``url`` and
    ``refers_to`` from the headers. Only the listed byte ranges are fetched.

    Duplicate entries are each read, and even a very large record is loaded fully by one worker.
    Other columns are ignored, and an empty index gives an empty result.
    """
    archive_dir = files.qualify_path(index_df.sparkSession, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for record in _fetch_records(archive_dir, entries):
            records.append(record)
            buffered_bytes += len(record["payload"]) + sum(
                map(len, record["headers"].values())
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    byte_ranges_df = index_df.select("archive", "offset", "length")
    headers = col("headers")
    return byte_ranges_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "refers_to": headers["warc-refers-to"],
        }
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit, with ``columns`` from the referenced response.

    The struct is null for other record types and when the response is missing. An existing
    ``original`` column is replaced, and all other columns are preserved.
    """
    originals_df = (
        records_df.where(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    records_df = records_df.drop("original")
    revisits_df = lookup(
        records_df.where(is_revisit), originals_df, "refers_to", "left"
    )
    return records_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _normalise_archive(source: str, target_dir: str, compression_level: int) -> dict:
    filesystem, path = _resolve_filesystem(source)
    stem = posixpath.basename(path).partition(".")[0]
    archive_name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "archive": archive_name, "records": 0, "damage": None}
    with (
        filesystem.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        _atomic_write(f"{target_dir}/{archive_name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{target_dir}/{archive_name}") as archive,
    ):
        try:
            for headers, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), compression_level
            ):
                entry = {
                    "archive": archive_name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                report["records"] += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and gzip member.

    Record boundaries come from Content-Length, never from scanning for a delimiter.
    """
    while header_block := _read_header_block(stream):
        headers = _parse_headers(header_block)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("A record has no valid Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header_block)]
        remaining = int(headers["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _BUFFER_BYTES))):
                raise EOFError("The archive ends within a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _read_header_block(stream: BinaryIO) -> bytes:
    """Read the next header block, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("A record does not start with WARC/")
    lines = [line]
    while line.strip(b"\r\n"):
        if not (line := stream.readline()):
            raise EOFError("The archive ends within a header")
        lines.append(line)
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _fetch_records(archive_dir: str, entries: Iterator[dict]) -> Iterator[dict]:
    for archive_name, archive_entries in groupby(
        entries, lambda entry: entry["archive"]
    ):
        filesystem, path = _resolve_filesystem(f"{archive_dir}/{archive_name}")
        # Buffering combines reads of adjacent records into a single request.
        with io.BufferedReader(
            filesystem.open_input_file(path), _BUFFER_BYTES
        ) as archive:
            for entry in archive_entries:
                archive.seek(entry["offset"])
                record = io.BytesIO(
                    zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                )
                headers = _parse_headers(_read_header_block(record))
                payload = record.read(int(headers["content-length"]))
                if headers.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(_BLANK_LINE)[2]
                yield entry | {"headers": headers, "payload": payload}
