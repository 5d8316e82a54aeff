"""Control totals for reconciling a run against a previous run or its source data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fundlake.operators.frames import union_with_labels


def compute_control_totals(
    reports: Mapping[str, DataFrame], measures: Mapping[str, Column]
) -> DataFrame:
    """Count rows and sum the measure per report, returning ``(report, row_count, control_total)``."""
    totals = {
        name: df.agg(
            count("*").alias("row_count"),
            F.sum(measures[name]).cast("double").alias("control_total"),
        )
        for name, df in reports.items()
    }
    return union_with_labels(totals, "report")


def row_count(df: DataFrame) -> Column:
    """Return the DataFrame's row count as a scalar subquery column."""
    return df.agg(count("*")).scalar()
