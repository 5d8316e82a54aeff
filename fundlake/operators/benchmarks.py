"""Market index returns, benchmark selection and joins to fund returns.

Broadcast tables here have at most one row per calendar day for a few selected indices, so they
stay small regardless of the number of funds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    lag,
    last,
    lit,
    map_from_entries,
    min_by,
    struct,
    when,
)

from fundlake.errors import MissingBenchmarkError
from fundlake.functions.statistics import relative_change
from fundlake.operators.frames import pivot_wide
from fundlake.operators.panel import cumulative_window, date_window
from fundlake.settings import PREFERRED_BENCHMARKS, TRACKED_INDICES


def align_to_market_dates(
    closes: DataFrame, indices: Sequence[str] | None = None
) -> DataFrame:
    """Align ``indices`` (all by default) to every date on which any index has a close.

    Missing closes are forward-filled. Dates before an index's first close remain null.
    """
    close_entry = struct("index_name", "close_value")
    if indices is None:
        index_names = closes.agg(collect_set("index_name")).scalar()
    else:
        index_names = lit(list(indices))
        close_entry = when(col("index_name").isin(*indices), close_entry)
    return (
        closes.groupBy("date")
        .agg(map_from_entries(collect_list(close_entry)).alias("closes"))
        .withColumn("names", index_names)
        .select(explode("names").alias("index_name"), "date", "closes")
        .selectExpr("index_name", "date", "closes[index_name] AS close_value")
        .withColumn(
            "close_value",
            last("close_value", ignorenulls=True).over(
                cumulative_window(date_window("index_name"))
            ),
        )
    )


def index_returns(closes: DataFrame, indices: Sequence[str] | None = None) -> DataFrame:
    """Compute ``(index_name, date, benchmark_return)`` between consecutive market dates.

    The return is 0 on forward-filled dates. Rows whose previous close is 0 are dropped.
    """
    previous_close = lag("close_value").over(date_window("index_name"))
    daily_return = relative_change(col("close_value"), previous_close)
    return (
        align_to_market_dates(closes, indices)
        .select("index_name", "date", daily_return.alias("benchmark_return"))
        .filter("benchmark_return IS NOT NULL")
    )


def require_benchmark(
    closes: DataFrame, preferred: Sequence[str] = PREFERRED_BENCHMARKS
) -> str:
    """Return the first preferred index that has a close, or raise ``MissingBenchmarkError``."""
    (name,) = _first_available_index(closes, preferred).first()
    if name is None:
        raise MissingBenchmarkError(
            f"No closes for any benchmark of {', '.join(preferred)}"
        )
    return name


def benchmark_returns(
    closes: DataFrame, preferred: Sequence[str] = PREFERRED_BENCHMARKS
) -> DataFrame:
    """Compute returns for the first preferred index that has a close; empty if there is none."""
    returns = index_returns(closes, preferred)
    if len(preferred) == 1:
        return returns
    return returns.join(
        broadcast(_first_available_index(closes, preferred)), "index_name", "left_semi"
    )


def join_benchmark_returns(
    returns: DataFrame, benchmark: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join daily fund returns to a single index's returns on date.

    Fund returns on unmatched dates, such as weekends, are not compounded into the next market date.
    """
    return returns.join(broadcast(benchmark), "date", how)


def with_index_returns(
    returns: DataFrame, closes: DataFrame, indices: Sequence[str] = TRACKED_INDICES
) -> DataFrame:
    """Add one return column per index, left-joined on date."""
    columns = {index: index_return_column(index) for index in indices}
    long_returns = index_returns(closes, indices)
    wide_returns = pivot_wide(
        long_returns, "date", "index_name", "benchmark_return", columns
    )
    return returns.join(broadcast(wide_returns), "date", "left")


def index_return_column(index: str) -> str:
    """Return the column name that :func:`with_index_returns` uses for ``index``."""
    return f"return_{index.lower()}"


def _first_available_index(closes: DataFrame, preferred: Sequence[str]) -> DataFrame:
    """Return one row with the highest-priority available ``index_name``, null if there is none."""
    name = col("index_name")
    priority = array_position(lit(list(preferred)), name)
    return closes.filter(name.isin(*preferred)).agg(
        min_by(name, priority).alias("index_name")
    )
