"""Process new files in a landing directory in micro-batches.

Only file paths are streamed; each micro-batch reads its files with a batch query. This allows
per-file format detection, matching CSV columns by name, and column pruning at the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fundlake.operators.frames import union_all
from fundlake.runtime import tune_session, with_small_splits
from fundlake.sources import files
from fundlake.sources.batch_folders import BatchTable
from fundlake.sources.csv_files import ORIGIN_COLUMN, group_files, origin
from fundlake.sources.raw import cast_csv_columns, require_columns, with_parquet_origin
from fundlake.sources.schemas import FILE_AND_LINE_TYPE, Dataset

# Maximum files per micro-batch. With a large backlog, this limits the size of the collected path
# list and the work lost if the query stops.
FILES_PER_BATCH = 2000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_FILENAME_PATTERN = re.compile(
    r"\.csv(\.(bz2|deflate|gz|lz4|snappy|zst))?$", re.IGNORECASE
)

Content = TypeVar("Content")


@dataclass(frozen=True)
class FileSource(Generic[Content]):
    """A stream of files at or under ``landing``, with ``read`` loading each batch of paths."""

    spark: SparkSession
    landing: str
    read: Callable[[list[str]], Content]
    files_per_batch: int = FILES_PER_BATCH

    def run(
        self,
        batch_handler: Callable[[Content, int], None],
        store_dir: str,
        name: str,
        interval: str | None = None,
        sink_tables: Iterable[BatchTable] = (),
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its ID, checkpointing in ``store_dir``.

        Without a trigger ``interval`` such as ``"5 minutes"``, process available files and stop.

        The ``sink_tables`` skip batch IDs they already contain, treating them as replays. A lost
        or stale checkpoint would reuse those IDs for different files, so it is rejected.
        """
        checkpoint_dir = files.join(store_dir, "checkpoints", name)
        started_batches = _count_started_batches(self.spark, checkpoint_dir)
        for table in sink_tables:
            table.require_no_more_than(started_batches)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(
                self.read(sorted(path for (path,) in batch_df.collect())), batch_id
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._paths().writeStream.foreachBatch(process_batch).trigger(**trigger)
        )
        query = writer.start(checkpointLocation=checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _paths(self) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = tune_session(self.spark).readStream.options(
            maxFileAge="36500d",
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
        )
        is_single_file = files.is_file(self.spark, self.landing)
        source = _to_literal_glob(self.landing) if is_single_file else self.landing
        return (
            reader.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(source)
            .select("path")
        )


def create_file_source(
    spark: SparkSession,
    dataset: Dataset,
    landing_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    small_splits: bool = False,
) -> FileSource[DataFrame]:
    """Create a source that reads new files at or under ``landing_path`` as raw dataset rows.

    ``*.csv`` files, compressed or not, are read as CSV with a header and all others as Parquet.
    Columns are matched by name. For order-sensitive datasets, ``line_no`` is a struct of ``file``
    and ``line``; rows without their own line number are ordered by file path and position in the
    file. Use ``small_splits`` when the scan tasks also write the rows and may need to sort them.
    """

    def read_batch(paths: list[str]) -> DataFrame:
        return _read_raw_files(
            with_small_splits(spark, paths) if small_splits else spark, dataset, paths
        )

    return FileSource(spark, landing_path, read_batch, files_per_batch)


def is_csv(path: str) -> bool:
    """Return whether the path has a plain or compressed CSV extension."""
    return bool(_CSV_FILENAME_PATTERN.search(path))


def _count_started_batches(spark: SparkSession, checkpoint_dir: str) -> int:
    """Count batches from the offset log, where Spark writes a file per batch ID before it runs."""
    offsets_dir = files.escape_glob(files.join(checkpoint_dir, "offsets"))
    batch_ids = filter(str.isdigit, files.glob_names(spark, offsets_dir, "*"))
    return max(map(int, batch_ids), default=-1) + 1


def _read_raw_files(
    spark: SparkSession, dataset: Dataset, paths: list[str]
) -> DataFrame:
    scans = []
    if parquet_paths := [files.escape_glob(path) for path in paths if not is_csv(path)]:
        reader = spark.read.schema(dataset.raw_schema)
        scans.append(
            with_parquet_origin(
                reader.parquet(*parquet_paths, recursiveFileLookup=True)
            )
        )
    if csv_paths := [files.escape_glob(path) for path in paths if is_csv(path)]:
        for group in group_files(spark, csv_paths):
            df = group.scan()
            require_columns(df, dataset, but="line_no")
            scans.append(cast_csv_columns(df, dataset))
    if not scans:
        schema = dataset.raw_schema.replace(
            "line_no bigint", f"line_no {FILE_AND_LINE_TYPE}"
        )
        return spark.createDataFrame([], schema).limit(0)
    return union_all(_select_declared_columns(df, dataset) for df in scans)


def _select_declared_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    if "line_no" in dataset.columns:
        source_line_no = (
            col("line_no") if "line_no" in df.columns else lit(None).cast("bigint")
        )
        line_no = when(source_line_no.isNull(), col(ORIGIN_COLUMN)).otherwise(
            origin(lit(""), source_line_no)
        )
        df = df.withColumn("line_no", line_no)
    return df.select(*dataset.columns)


def _to_literal_glob(path: str) -> str:
    """Return a glob matching only this file, since file streams require a directory or a glob."""
    parent_dir, separator, filename = path.rpartition("/")
    return f"{parent_dir}{separator}{{{filename}}}"
