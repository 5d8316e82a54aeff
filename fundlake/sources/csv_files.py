"""Read and write RFC 4180 CSV with a header, so that arbitrary text round-trips.

Uncompressed files are read in parallel across their splits. A splittable text scan first detects
which files contain multiline values. Those are parsed with ``csv_records`` and ``from_csv``; the
rest use Spark's built-in CSV reader.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    from_csv,
    inline,
    min_by,
    struct,
    to_csv,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fundlake.functions.csv_text import opens_quoted_value
from fundlake.operators.frames import union_all
from fundlake.sources import files
from fundlake.sources.csv_records import is_blank, position_in_file, extract_records

# Metadata column with each row's source ``file`` and a monotonically increasing ``line``.
ORIGIN_COLUMN = "_origin"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, since other tools may have to read each file in full.
RECORDS_PER_FILE = 250_000

# Every CSV tool supports gzip, and its fastest level gives most of the size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class FileGroup(NamedTuple):
    """CSV files with the same header, where either all or none contain multiline values."""

    spark: SparkSession
    paths: list[str]
    columns: StructType
    multi_line: bool

    def in_order(self) -> DataFrame:
        """Read rows in file order with Spark's built-in reader, which may not split the files."""
        return self._read(multiLine=self.multi_line)

    def scan(self, **options: str) -> DataFrame:
        """Read all rows as string columns and add ``ORIGIN_COLUMN``."""
        if not self.multi_line:
            row_origin = origin(col("_metadata.file_path"), position_in_file())
            return self._read(**options).withColumn(ORIGIN_COLUMN, row_origin)
        records = extract_records(_read_lines(self.spark, self.paths, lineSep="\n"))
        # The inline generator prevents Spark from re-parsing the record for each column.
        fields = inline(
            array(from_csv("text", self.columns.toDDL(), _CSV_OPTIONS | options))
        )
        return records.select(
            fields, origin(col("file"), col("line")).alias(ORIGIN_COLUMN)
        )

    def _read(self, **options: str | bool) -> DataFrame:
        reader = self.spark.read.options(
            **_CSV_OPTIONS, **options, recursiveFileLookup=True
        )
        return reader.csv(self.paths, self.columns)


def origin(file: Column, line: Column) -> Column:
    """Build the struct stored in ``ORIGIN_COLUMN``."""
    return struct(file.alias("file"), line.alias("line"))


def write_csv(
    df: DataFrame,
    path: str,
    split_files: bool = True,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write a CSV dataset, failing by default if ``path`` exists. Arrays are serialised as JSON.

    Part files are numbered in the order of ``df``, so sorted input reads back sorted. If
    ``split_files`` is false, there is no limit on records per file. If ``compressed`` is true,
    parts are written as ``.csv.gz`` files, which are not splittable.
    """
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    csv_df = df.withColumns({name: to_json(name) for name in array_columns})
    max_records = RECORDS_PER_FILE if split_files else 0
    writer = csv_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=max_records
    ).partitionBy(*partition_by)
    writer.options(**(_GZIP_OPTIONS if compressed else {})).csv(path, mode=mode)


def write_wide_csv(
    df: DataFrame,
    values: Column,
    headers: Sequence[str],
    path: str,
    mode: str = "error",
) -> None:
    """Like :func:`write_csv`, but from an array column too wide to expand into Spark columns.

    The elements of ``values`` must not need quoting or escaping.
    """
    lines = df.select(array_join(values, ",", "").alias(",".join(headers)))
    lines.write.csv(path, mode=mode, header=True, sep="\t")


def read_csv_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, whose files are small enough for one task each."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path, schema)


def read_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files as strings and union them by column name. At least one must have a header."""
    return union_all(group.scan() for group in group_files(spark, path)).drop(
        ORIGIN_COLUMN
    )


def group_files(spark: SparkSession, path: str | list[str]) -> list[FileGroup]:
    """Group non-blank files that can be read in one scan. Groups are ordered by their first path.

    Lines are inspected on the executors; only a header hash and two flags per file are collected
    to the driver.
    """
    text = col("value")
    lines = _read_lines(spark, path).select(
        "_metadata.file_path", position_in_file().alias("line"), text
    )
    file_profiles = (
        lines.filter(~is_blank(text))
        .withColumn("opens", opens_quoted_value(text))
        .groupBy("file_path")
        .agg(min_by(xxhash64(text), "line"), min_by("opens", "line"), bool_or("opens"))
    )
    groups = defaultdict(list)
    for uri, *group_key in sorted(file_profiles.collect()):
        groups[tuple(group_key)].append(files.from_uri(uri))
    return [
        FileGroup(
            spark,
            paths,
            _read_header_schema(spark, paths[0], multi_line_header),
            multi_line,
        )
        for (_, multi_line_header, multi_line), paths in groups.items()
    ]


def to_csv_record() -> Column:
    """Serialise all columns of a row as one CSV record."""
    return to_csv(struct("*"), {**_CSV_OPTIONS, "header": False})


def _read_lines(
    spark: SparkSession, path: str | list[str], **options: str
) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True, **options)


def _read_header_schema(spark: SparkSession, path: str, multi_line: bool) -> StructType:
    return spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path).schema
