"""Upsert batches of changes into existing rows. Each change has a ``batch`` number.

Existing rows usually far outnumber the changes, so unaffected rows are only filtered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, max_by

from fundlake.operators.frames import BROADCAST_ROWS


def replace_rows(
    earlier: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``earlier`` on a non-null ``key``, using each key's latest batch."""
    value_cols = [name for name in earlier.columns if name not in key]
    latest = changes.groupBy(*key).agg(
        *(max_by(name, "batch").alias(name) for name in value_cols)
    )
    return earlier.join(changes.select(*key), list(key), "left_anti").unionByName(
        latest
    )


def upsert_daily_rows(
    earlier: DataFrame, changes: DataFrame, series_col: str
) -> DataFrame:
    """Upsert daily rows, like :func:`replace_rows`.

    Each batch must be unique on ``series_col``, ``year`` and ``date``. Only rows whose date appears
    in multiple batches are shuffled. The number of such dates is bounded by the calendar, so they
    are broadcast regardless of table size.
    """
    date_cols = ["year", "date"]
    combined = earlier.withColumn("batch", lit(-1)).unionByName(changes)
    dates = combined.groupBy(*date_cols).agg(
        (F.min("batch") < F.max("batch")).alias("several")
    )
    shared_dates = broadcast(dates.filter("several").select(*date_cols))
    value_cols = [
        name for name in earlier.columns if name not in (*date_cols, series_col)
    ]
    latest = (
        combined.join(shared_dates, date_cols, "left_semi")
        .groupBy(series_col, *date_cols)
        .agg(*(max_by(name, "batch").alias(name) for name in value_cols))
    )
    return (
        combined.join(shared_dates, date_cols, "left_anti")
        .drop("batch")
        .unionByName(latest)
    )


def replace_groups(earlier: DataFrame, changes: DataFrame, group: str) -> DataFrame:
    """Overwrite each changed group with its latest batch, even if that batch has fewer rows.

    Changed groups are counted first to choose a join strategy. Otherwise Spark would shuffle all
    existing rows to join them with a few groups.
    """
    latest_batches = changes.groupBy(group).agg(F.max("batch").alias("batch"))
    if not (n_groups := latest_batches.count()):
        return earlier
    latest_batches = latest_batches.hint(
        "broadcast" if n_groups <= BROADCAST_ROWS else "merge"
    )
    latest = changes.join(latest_batches, [group, "batch"], "left_semi").drop("batch")
    return earlier.join(latest_batches, group, "left_anti").unionByName(latest)
