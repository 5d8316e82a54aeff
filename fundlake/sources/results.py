"""Output directory for a job's named results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from fundlake.errors import MissingOutputError, OutputPathConflictError
from fundlake.runtime import map_concurrently, get_parquet_codec
from fundlake.sources import files
from fundlake.sources.csv_files import read_csv_output, write_csv, write_wide_csv

# Name prefixes of everything a complete or partial Spark write leaves in its output directory.
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")


@dataclass(frozen=True)
class ResultFolder:
    """Writes each result to its own subdirectory. A rerun overwrites only that subdirectory.

    The write fails if the target path is a file or contains files not written by Spark.
    Set ``compressed`` for large results to write CSV part files as ``.csv.gz``.
    """

    spark: SparkSession
    path: str
    compressed: bool = False

    def location(self, name: str) -> str:
        """Return the output path of a result."""
        return files.join(self.path, name)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a result as Parquet and read it back."""
        writer = df.write.option("compression", get_parquet_codec(self.spark))
        writer.parquet(self._replaceable(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(
            files.escape_glob(self.location(name))
        )

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Save a result as CSV with a header and read it back. Array columns are not supported."""
        self._write_csv(df, self._replaceable(name))
        return read_csv_output(
            self.spark, files.escape_glob(self.location(name)), df.schema
        )

    def save_wide_csv(
        self, name: str, df: DataFrame, values: Column, headers: Sequence[str]
    ) -> None:
        """Save a result as CSV with one column for each element of the array ``values``."""
        write_wide_csv(df, values, headers, self._replaceable(name), mode="overwrite")

    def publish(self, reports: Mapping[str, DataFrame]) -> None:
        """Save several results concurrently, each as CSV with a header."""
        paths = {name: self._replaceable(name) for name in reports}
        map_concurrently(
            self.spark, lambda name: self._write_csv(reports[name], paths[name]), paths
        )

    def require(self, *names: str) -> None:
        """Raise ``MissingOutputError`` if any named result is missing or incomplete."""
        missing = [
            name
            for name in names
            if not files.is_complete(self.spark, self.location(name))
        ]
        if missing:
            raise MissingOutputError(
                f"Missing output in {self.path}: {', '.join(missing)}"
            )

    def _write_csv(self, df: DataFrame, path: str) -> None:
        write_csv(df, path, mode="overwrite", compressed=self.compressed)

    def _replaceable(self, name: str) -> str:
        """Return a result's output path after checking that it is safe to overwrite."""
        path = self.location(name)
        entries = files.glob_names(self.spark, files.escape_glob(path), "*")
        has_non_spark_files = any(
            not entry.startswith(_SPARK_OUTPUT_PREFIXES) for entry in entries
        )
        if has_non_spark_files or files.is_file(self.spark, path):
            raise OutputPathConflictError(
                f"{path} is not an earlier result and was left as it is"
            )
        return path
