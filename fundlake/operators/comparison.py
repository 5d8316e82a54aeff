"""Rebase selected funds and market indices to a common scale for charting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    first,
    lit,
    min_by,
    try_divide,
    when,
)

from fundlake.operators.benchmarks import align_to_market_dates
from fundlake.operators.panel import forward_fill_prices, cumulative_window, date_window
from fundlake.settings import TRACKED_INDICES


def rebased_comparison(
    prices: DataFrame,
    closes: DataFrame,
    fund_names: Mapping[int, str | None],
    end: dt.date | None,
    years: int = 3,
    indices: Sequence[str] = TRACKED_INDICES,
) -> DataFrame:
    """Return rebased fund and index series for the trailing ``years`` up to ``end``.

    Each series is rebased to 100 at its own first observation, then restricted to the dates common
    to all series. ``fund_names`` maps fund codes to names. The code filter is pushed down to the
    scan, so only those funds are cleaned. The result is empty if ``end`` is ``None``.
    """
    end_date = lit(end).cast("date")
    in_period = col("date").between(add_months(end_date, -12 * years), end_date)
    code_col = col("amfi_code")
    name_exprs = (when(code_col == code, name) for code, name in fund_names.items())
    fund_series = (
        forward_fill_prices(prices.filter(code_col.isin(*fund_names)))
        .filter(in_period)
        .select(
            code_col.cast("string").alias("series_id"),
            "date",
            coalesce(*name_exprs, lit(None).cast("string")).alias("series_name"),
            col("nav").alias("value"),
        )
    )
    series = fund_series.unionByName(_index_series(closes.filter(in_period), indices))
    base_value = first("value").over(cumulative_window(date_window("series_id")))
    rebased = series.withColumn("rebased_value", try_divide("value", base_value) * 100)
    series_count = series.agg(count_distinct("series_id")).scalar()
    return (
        rebased.withColumn(
            "series_that_day", count("*").over(Window.partitionBy("date"))
        )
        .filter(col("series_that_day") == series_count)
        .select("series_id", "date", "series_name", "rebased_value")
    )


def _index_series(closes: DataFrame, indices: Sequence[str]) -> DataFrame:
    """Align ``indices`` to all market dates, forward-filling gaps and backfilling leading nulls."""
    close_date = when(col("close_value").isNotNull(), col("date"))
    first_close = min_by("close_value", close_date).over(
        Window.partitionBy("index_name")
    )
    return (
        align_to_market_dates(closes, indices)
        .withColumn("value", coalesce("close_value", first_close))
        .filter("value IS NOT NULL")
        .selectExpr(
            "index_name AS series_id", "date", "index_name AS series_name", "value"
        )
    )
