"""Profile a directory of numbered CSV datasets without a predefined schema."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fundlake.functions.csv_text import infer_column_type
from fundlake.operators.frames import column, union_all
from fundlake.runtime import map_concurrently
from fundlake.sources import files
from fundlake.sources.csv_files import ORIGIN_COLUMN, to_csv_record, group_files

log = logging.getLogger(__name__)

_NUMBERED_CSV_GLOB = "[0-9][0-9]_*.csv"
_REPORT_SCHEMA = (
    "dataset string, size_bytes bigint, row_count bigint, column_count int, "
    "column_names array<string>, column_types array<string>, preview array<string>, error string"
)


def inspect_folder(
    spark: SparkSession, input_dir: str, preview_rows: int = 2
) -> DataFrame:
    """Return the size, shape, inferred types and first records of every ``NN_name.csv``.

    Read failures are reported in the ``error`` column and do not stop the other datasets.
    """

    def inspect_dataset(name: str) -> dict:
        path = files.join(input_dir, name)
        report = {
            "dataset": name.partition("_")[2].removesuffix(".csv"),
            "size_bytes": files.size_in_bytes(spark, path),
        }
        try:
            return report | _profile_csv(spark, path, preview_rows)
        except (PySparkException, Py4JJavaError, ValueError) as exc:
            message = _first_error_line(exc)
            log.warning("Cannot read %s: %s", path, message)
            return report | {"error": message}

    names = files.glob_names(spark, input_dir, _NUMBERED_CSV_GLOB)
    return spark.createDataFrame(
        map_concurrently(spark, inspect_dataset, names), _REPORT_SCHEMA
    )


def _profile_csv(spark: SparkSession, path: str, preview_rows: int) -> dict:
    """Profile a CSV, using one aggregation to count rows, infer types and detect malformed records."""
    if not (groups := group_files(spark, path)):
        raise ValueError("The dataset has no header")
    df = union_all(group.scan(mode="FAILFAST") for group in groups).drop(ORIGIN_COLUMN)
    type_exprs = (infer_column_type(column(name)).alias("type") for name in df.columns)
    row_count, *column_types = df.agg(count("*"), *type_exprs).first()
    ordered_records = union_all(group.in_order() for group in groups).select(
        to_csv_record()
    )
    return {
        "row_count": row_count,
        "column_count": len(df.columns),
        "column_names": df.columns,
        "column_types": column_types,
        "preview": [record for (record,) in ordered_records.take(preview_rows)],
    }


def _first_error_line(exc: Exception) -> str:
    cause = exc.java_exception.toString() if isinstance(exc, Py4JJavaError) else exc
    return str(cause).partition("\n")[0]
