"""The daily price panel (one row per fund and calendar day) and its derived time series.

Every function expects at most one price per fund and day, so window partitions are bounded by the
date range regardless of the raw row count. All windows share one shuffle by fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, max_by, trunc

from fundlake.functions.statistics import relative_change

_FUND_WINDOW = "PARTITION BY amfi_code ORDER BY date"
_FUND_CUMULATIVE_WINDOW = f"{_FUND_WINDOW} ROWS UNBOUNDED PRECEDING"
_FUND_FULL_WINDOW = (
    f"{_FUND_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def date_window(key: str = "amfi_code") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date."""
    return Window.partitionBy(key).orderBy("date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_fill_end_date(prices: DataFrame) -> DataFrame:
    """Add ``carried_until``: the day before the fund's next price, or ``date`` if there is none."""
    return prices.selectExpr(
        "*", f"coalesce(lead(date) OVER ({_FUND_WINDOW}) - 1, date) AS carried_until"
    )


def explode_date_ranges(date_ranges: DataFrame) -> DataFrame:
    """Explode to daily rows through ``carried_until``; the original date becomes ``price_date``."""
    return date_ranges.selectExpr(
        "* EXCEPT (date, carried_until)",
        "explode(sequence(date, carried_until)) AS date",
        "date AS price_date",
    )


def forward_fill_prices(prices: DataFrame) -> DataFrame:
    """``(amfi_code, date, nav)`` for every day from each fund's first price to its last.

    A day without a price takes the latest one before it. Filling twice changes nothing.
    """
    return explode_date_ranges(with_fill_end_date(prices)).select(
        "amfi_code", "date", "nav"
    )


def daily_panel(prices: DataFrame) -> DataFrame:
    """Build the forward-filled daily panel with the columns needed for per-fund metrics.

    In addition to ``amfi_code``, ``date`` and ``nav``, it has ``price_date``, ``known_on`` (the
    date of the first price on or after the day), ``daily_return`` (null on the first day, 0 on
    filled days), the fund's ``last_date``, ``running_max``, ``drawdown``, ``peak_date`` and the
    fund's ``worst_drawdown``. Windows run over the published prices before they are exploded to
    daily rows, and Spark prunes any window columns the caller does not use.
    """
    date_ranges = (
        with_fill_end_date(prices)
        .selectExpr(
            "*",
            "carried_until + 1 AS next_date",
            f"nav / lag(nav) OVER ({_FUND_WINDOW}) - 1 AS change",
            f"max(date) OVER ({_FUND_FULL_WINDOW}) AS last_date",
            f"max(nav) OVER ({_FUND_CUMULATIVE_WINDOW}) AS running_max",
        )
        .selectExpr(
            "*",
            "nav / running_max - 1 AS drawdown",
            f"min(nav / running_max - 1) OVER ({_FUND_FULL_WINDOW}) AS worst_drawdown",
            f"max(if(nav = running_max, carried_until, NULL)) OVER ({_FUND_CUMULATIVE_WINDOW}) AS last_peak",
        )
    )
    return explode_date_ranges(date_ranges).selectExpr(
        "amfi_code",
        "date",
        "nav",
        "price_date",
        "if(date = price_date, date, next_date) AS known_on",
        "if(date = price_date, change, 0) AS daily_return",
        "last_date",
        "running_max",
        "drawdown",
        "if(nav = running_max, date, last_peak) AS peak_date",
        "worst_drawdown",
    )


def daily_returns(prices: DataFrame) -> DataFrame:
    """``(amfi_code, date, daily_return)`` for every calendar day of a fund but its first."""
    returns = daily_panel(prices).select("amfi_code", "date", "daily_return")
    return returns.filter("daily_return IS NOT NULL")


def drawdown_series(prices: DataFrame) -> DataFrame:
    """Return each fund's daily drawdown from its running maximum, with the latest peak date."""
    return daily_panel(prices).select(
        "amfi_code", "date", "nav", "running_max", "drawdown", "peak_date"
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Compute ``(amfi_code, month, month_return)`` from consecutive month-end prices.

    ``month`` is the first day of the month. A fund's last month ends at its last price, and its
    first month has a null return.
    """
    month_ends = (
        forward_fill_prices(prices)
        .groupBy("amfi_code", trunc("date", "month").alias("month"))
        .agg(max_by("nav", "date").alias("nav"))
    )
    previous_nav = lag("nav").over(Window.partitionBy("amfi_code").orderBy("month"))
    return month_ends.select(
        "amfi_code",
        "month",
        relative_change(col("nav"), previous_nav).alias("month_return"),
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return each fund's latest price as ``(amfi_code, last_date, last_nav)``."""
    return prices.groupBy("amfi_code").agg(
        F.max("date").alias("last_date"), max_by("nav", "date").alias("last_nav")
    )


def moving_average(daily_prices: DataFrame, days: int = 30) -> DataFrame:
    """Add ``ma_<days>`` to forward-filled prices, using a partial window for a fund's first days."""
    if days < 1:
        raise ValueError(f"days must be positive, got {days}")
    trailing_window = date_window().rowsBetween(1 - days, Window.currentRow)
    return daily_prices.withColumn(f"ma_{days}", avg("nav").over(trailing_window))
