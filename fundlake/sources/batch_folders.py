"""Append-only incremental tables, stored as one plain Parquet folder per batch.

    daily_flows/snapshot=12/    all batches before 12, compacted
    daily_flows/batch=12/
    daily_flows/batch=13/

Each folder is a regular Spark write, committed once its ``_SUCCESS`` marker exists. Nothing is
overwritten or deleted: readers ignore an interrupted write, and its retry goes to ``batch=13.1``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fundlake.errors import StaleCheckpointError
from fundlake.runtime import get_parquet_codec
from fundlake.sources import files

# Merge-on-read tables are compacted after this many batches.
BATCHES_PER_SNAPSHOT = 50


@dataclass(frozen=True)
class TableLayout:
    """A table's DDL schema, date column for ``year`` partitioning, and sort order within files.

    ``combine`` merges the base rows with later batches, which include a ``batch`` number column,
    to produce the current rows. If omitted, all rows are unioned.
    """

    schema: str
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class BatchTable:
    """A table stored under ``path``. One job may append while others read or compact."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def folders(self) -> list[str]:
        """List the active folders: the latest committed snapshot and later committed batches."""
        return [files.join(self.path, name) for name in self._current()]

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by year. Empty before the first write."""
        df = self._combined(self._current())
        if years is not None:
            df = df.filter(col("year").isin(*years))
        return df.select(*self._columns)

    def read_newest(self) -> DataFrame:
        """Read only the latest folder: the last batch, or a snapshot that includes it."""
        return self._combined(self._current()[-1:]).select(*self._columns)

    def years(self) -> list[int]:
        """List the year partitions that may contain rows, using folder names only."""
        active_folders = set(self._current())
        partitions = files.glob_path_parts(self.spark, self._literal, "*/year=*")
        return sorted(
            {
                _parse_batch_number(year)
                for folder, year in partitions
                if folder in active_folders
            }
        )

    def years_of(self, df: DataFrame) -> list[int]:
        """List the year partitions that ``df`` would be written to."""
        years = df.select(F.year(self.layout.dated_by)).distinct()
        return sorted(year for (year,) in years.collect())

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot."""
        self._write(df, "snapshot=0")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch, defaulting to the next batch ID. Replaying the last batch is a no-op."""
        active_folders = self._current()
        next_batch_id = _next_batch_number(active_folders)
        if batch_id == next_batch_id - 1:
            return
        if batch_id is not None and batch_id < next_batch_id:
            raise StaleCheckpointError(
                f"{self.path} holds batch {next_batch_id - 1}, but its stream is at batch {batch_id}"
            )
        if self.layout.combine and len(active_folders) > BATCHES_PER_SNAPSHOT:
            self.compact()
        self._write(df, f"batch={next_batch_id if batch_id is None else batch_id}")

    def require_no_more_than(self, max_batches: int) -> None:
        """Raise if the table has more batches than the stream's checkpoint records as started."""
        if (next_batch_id := _next_batch_number(self._current())) > max_batches:
            raise StaleCheckpointError(
                f"{self.path} holds batch {next_batch_id - 1}, which its stream's checkpoint lacks. "
                "Restore that checkpoint, or take the landed files into a new folder"
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot to avoid merging on read."""
        if len(active_folders := self._current()) > 1:
            rebalance_keys = [*self._partitions, *self.layout.sorted_by[:1]]
            df = self._combined(active_folders).hint("rebalance", *rebalance_keys)
            self._write(df, f"snapshot={_next_batch_number(active_folders)}")

    def superseded(self) -> list[str]:
        """List folders no new reader will open: compacted ones and failed writes since retried.

        An uncommitted snapshot may still be in progress, so it is listed only after a later
        snapshot commits.
        """
        active_folders = self._current()
        cutoffs = {
            "batch": _next_batch_number(active_folders),
            "snapshot": _parse_batch_number(active_folders[0]) if active_folders else 0,
        }
        return [
            files.join(self.path, name)
            for prefix, cutoff in cutoffs.items()
            for name in files.glob_names(self.spark, self._literal, f"{prefix}=*")
            if name not in active_folders and _parse_batch_number(name) < cutoff
        ]

    @property
    def _literal(self) -> str:
        """The glob-escaped path. Spark writes to literal paths but lists and reads by glob."""
        return files.escape_glob(str(self.path))

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.layout.schema).names

    @property
    def _partitions(self) -> list[str]:
        return ["year"] if self.layout.dated_by else []

    def _current(self) -> list[str]:
        committed = sorted(
            files.list_complete_folders(self.spark, self._literal, "*=*"),
            key=_parse_batch_number,
        )
        snapshot = [name for name in committed if name.startswith("snapshot=")][-1:]
        batches = [name for name in committed if name.startswith("batch=")]
        return snapshot + [
            name
            for name in batches
            if _parse_batch_number(name) >= _next_batch_number(snapshot)
        ]

    def _combined(self, names: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            [self.layout.schema, *(f"{name} int" for name in self._partitions)]
        )
        if not names:
            return self.spark.createDataFrame([], schema).limit(0)
        first_path, *batch_paths = (files.join(self._literal, name) for name in names)
        base_df = self.spark.read.schema(schema).parquet(first_path)
        if not batch_paths:
            return base_df
        reader = self.spark.read.schema(f"{schema}, batch double").option(
            "basePath", self.path
        )
        batches_df = reader.parquet(*batch_paths)
        if self.layout.combine:
            return self.layout.combine(base_df, batches_df)
        return base_df.unionByName(batches_df.drop("batch"))

    def _write(self, df: DataFrame, name: str) -> None:
        df = df.select(*self._columns)
        if self.layout.dated_by:
            df = df.withColumn("year", F.year(self.layout.dated_by))
        if self.layout.sorted_by:
            df = df.sortWithinPartitions(*self._partitions, *self.layout.sorted_by)
        prior_attempts = len(
            files.glob_names(self.spark, self._literal, f"{{{name},{name}.*}}")
        )
        folder = files.join(
            self.path, f"{name}.{prior_attempts}" if prior_attempts else name
        )
        # Some clusters disable the _SUCCESS marker, but this table needs it to commit a write.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            folder,
            partitionBy=self._partitions,
            compression=get_parquet_codec(self.spark),
        )


def _parse_batch_number(name: str) -> int:
    return int(name.partition("=")[2].partition(".")[0])


def _next_batch_number(folders: Sequence[str]) -> int:
    """Return the first batch number not covered by ``folders``."""
    return (
        _parse_batch_number(folders[-1]) + folders[-1].startswith("batch=")
        if folders
        else 0
    )
