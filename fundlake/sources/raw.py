"""Reader for a directory of raw datasets stored as Parquet or CSV."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, regexp_replace, shiftleft

from fundlake.errors import MissingInputError
from fundlake.functions.parsing import parse_date, parse_number, parse_whole_number
from fundlake.operators.frames import union_all
from fundlake.runtime import tune_session
from fundlake.sources import files
from fundlake.sources.csv_files import ORIGIN_COLUMN, group_files, origin
from fundlake.sources.schemas import DATE_TEXT, NUMBER_TEXT, Dataset

# A derived line number holds the row position in this many low bits and the file index above them.
_POSITION_BITS = 42

_TEXT_CONVERTERS = {DATE_TEXT: parse_date, NUMBER_TEXT: parse_number}
_CSV_CONVERTERS = {
    "bigint": parse_whole_number,
    "int": lambda text: parse_whole_number(text, "int"),
    "double": parse_number,
    "timestamp": lambda text: text.try_cast("timestamp"),
    "array<string>": lambda text: from_json(text, "array<string>"),
}


class _DatasetScan(NamedTuple):
    """A dataset's DataFrame (with the origin column for CSV) and a callable listing its files."""

    rows: DataFrame
    paths: Callable[[], list[str]]
    is_csv: bool


class RawDatasetReader:
    """Reads datasets by name, trying ``name.parquet``, ``NN_name.csv``, then ``name.csv``.

    The file listing is cached on first read, so all steps of a job see the same files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = tune_session(spark)
        self.path = path
        self._scans: dict[str, _DatasetScan] = {}

    def find(self, dataset: Dataset) -> str | None:
        """Return the dataset's path, or ``None`` if it does not exist."""
        name = dataset.name
        for pattern in (f"{name}.parquet", f"[0-9][0-9]_{name}.csv", f"{name}.csv"):
            if matches := files.glob_names(self.spark, self.path, pattern):
                return files.join(self.path, matches[0])
        return None

    def require(self, *datasets: Dataset) -> list[str]:
        """Return the datasets' paths, or fail fast with an error listing all missing datasets."""
        paths = [self.find(dataset) for dataset in datasets]
        missing = [
            dataset.name for dataset, path in zip(datasets, paths) if path is None
        ]
        if missing:
            raise MissingInputError(
                f"Missing input in {self.path}: {', '.join(missing)}"
            )
        return paths

    def scan(self, dataset: Dataset) -> DataFrame:
        """Return the rows exactly as stored, for copying or counting."""
        return self._scan_of(dataset).rows.drop(ORIGIN_COLUMN)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the raw rows, leaving date and number text as strings to validate during cleaning.

        Columns are matched by name. If ``line_no`` is declared but missing, it is derived from
        the file order and the row order within each file.
        """
        df, list_paths, is_csv = self._scan_of(dataset)
        if "line_no" in dataset.columns and "line_no" not in df.columns:
            df = _with_line_numbers(
                df if is_csv else with_parquet_origin(df), list_paths()
            )
        df = df.drop(ORIGIN_COLUMN)
        return cast_csv_columns(df, dataset) if is_csv else df

    def read_typed(self, dataset: Dataset) -> DataFrame:
        """Read only the declared columns, fully typed. Bad values become null; all rows remain."""
        df = self.read(dataset)
        require_columns(df, dataset)
        return _apply_converters(df, dataset, _TEXT_CONVERTERS).select(*dataset.columns)

    def _scan_of(self, dataset: Dataset) -> _DatasetScan:
        if dataset.name not in self._scans:
            (path,) = self.require(dataset)
            self._scans.setdefault(dataset.name, self._open(path))
        return self._scans[dataset.name]

    def _open(self, path: str) -> _DatasetScan:
        if not path.endswith(".csv"):
            df = self.spark.read.parquet(path)
            return _DatasetScan(df, df.inputFiles, is_csv=False)
        if not (groups := group_files(self.spark, path)):
            raise MissingInputError(f"Missing header in {path}")
        list_paths = self.spark.read.text(path, recursiveFileLookup=True).inputFiles
        return _DatasetScan(
            union_all(group.scan() for group in groups), list_paths, is_csv=True
        )


def require_columns(df: DataFrame, dataset: Dataset, but: str | None = None) -> None:
    """Raise ``MissingInputError`` listing any missing declared columns, ignoring ``but``."""
    if missing := [name for name in dataset.columns if name not in (*df.columns, but)]:
        raise MissingInputError(
            f"Missing column in {dataset.name}: {', '.join(missing)}"
        )


def cast_csv_columns(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast string columns to their declared types, leaving date and number text for cleaning."""
    return _apply_converters(df, dataset, _CSV_CONVERTERS)


def with_parquet_origin(df: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMN`` to a Parquet scan, in the same format as for CSV scans."""
    origin_col = origin(col("_metadata.file_path"), col("_metadata.row_index"))
    return df.withColumn(ORIGIN_COLUMN, origin_col)


def _apply_converters(df: DataFrame, dataset: Dataset, converters: dict) -> DataFrame:
    return df.withColumns(
        {
            name: converters[column_type](col(name))
            for name, column_type in dataset.columns.items()
            if column_type in converters and name in df.columns
        }
    )


def _with_line_numbers(df: DataFrame, paths: list[str]) -> DataFrame:
    """Add ``line_no``, ordered by file path and row position, avoiding a single-partition sort."""
    file_order_df = df.sparkSession.createDataFrame(
        [(path, index) for index, path in enumerate(sorted(paths))],
        "source_file string, file_number bigint",
    ).withColumn("source_file", _strip_scheme("source_file"))
    source_df = df.withColumn("source_file", _strip_scheme(f"{ORIGIN_COLUMN}.file"))
    line_no = shiftleft("file_number", _POSITION_BITS) + col(ORIGIN_COLUMN)["line"] + 1
    return (
        source_df.join(broadcast(file_order_df), "source_file", "left")
        .select(line_no.alias("line_no"), "*")
        .drop("source_file", "file_number")
    )


def _strip_scheme(uri_col: str) -> Column:
    """Strip the URI scheme, since Spark reports the same file as ``file:/a`` or ``file:///a``."""
    return regexp_replace(uri_col, "^[^/]*/+", "")
