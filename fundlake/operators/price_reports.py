"""NAV and weekly return reports. ``daily_prices`` is gap-filled to one row per fund per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_format,
    min_by,
    stddev_pop,
    stddev_samp,
    struct,
    trunc,
    when,
)

from fundlake.functions.statistics import round_for_ranking
from fundlake.operators.dimensions import join_fund_attributes, with_fund_label
from fundlake.operators.panel import daily_returns


def monthly_average_nav(daily_prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the monthly average NAV of each fund in ``funds``, over all calendar days."""
    monthly = daily_prices.groupBy(
        "amfi_code", trunc("date", "month").alias("month")
    ).agg(avg("nav").alias("avg_nav"))
    return join_fund_attributes(monthly, funds, "fund_name", how="inner").select(
        "amfi_code",
        date_format("month", "yyyy-MM").alias("month"),
        "fund_name",
        "avg_nav",
    )


def top_volatile_funds(
    daily_prices: DataFrame, funds: DataFrame, count: int = 3, more_days_than: int = 30
) -> DataFrame:
    """Return the top ``count`` of ``funds`` by population standard deviation of NAV, not returns."""
    volatility = (
        daily_prices.groupBy("amfi_code")
        .agg(stddev_pop("nav").alias("nav_volatility"), F.count("*").alias("days"))
        .filter(col("days") > more_days_than)
    )
    return (
        join_fund_attributes(volatility, funds, "fund_name", how="inner")
        .select("amfi_code", "fund_name", "nav_volatility")
        .orderBy(F.round("nav_volatility", 6).desc(), "amfi_code")
        .limit(count)
    )


def nav_trends(daily_prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the daily prices of the given funds, with fund name and category."""
    enriched = join_fund_attributes(
        daily_prices, funds, "fund_name", "category", how="inner"
    )
    return enriched.select("amfi_code", "date", "fund_name", "category", "nav")


def nav_summary(trends: DataFrame) -> DataFrame:
    """Aggregate :func:`nav_trends` by fund name: min, max, mean and sample standard deviation."""
    return trends.groupBy("fund_name").agg(
        F.min("nav").alias("min_nav"),
        F.max("nav").alias("max_nav"),
        avg("nav").alias("mean_nav"),
        stddev_samp("nav").alias("std_nav"),
    )


def weekly_summary(
    daily_prices: DataFrame, funds: DataFrame, start_date: dt.date
) -> DataFrame:
    """Return each fund's daily return statistics (in percent) and down days from ``start_date``.

    The calendar has no gaps, so only a one-day lookback has to be read.
    """
    recent_prices = daily_prices.filter(
        col("date") >= start_date - dt.timedelta(days=1)
    )
    summary = (
        daily_returns(recent_prices)
        .groupBy("amfi_code")
        .agg(
            (avg("daily_return") * 100).alias("avg_daily_return"),
            (stddev_samp("daily_return") * 100).alias("stddev_daily_return"),
            (F.min("daily_return") * 100).alias("min_daily_return"),
            (F.max("daily_return") * 100).alias("max_daily_return"),
            count_if(col("daily_return") < 0).alias("down_days"),
            F.count("*").alias("observations"),
        )
    )
    enriched = with_fund_label(summary, funds, "fund_name")
    return enriched.select("amfi_code", "fund_name", *summary.columns[1:])


def weekly_headline(summary: DataFrame) -> DataFrame:
    """Return one row with the week's fund count, best mean return and least volatile fund."""
    volatility_sort_key = when(
        col("stddev_daily_return").isNotNull(),
        struct(
            round_for_ranking("stddev_daily_return"),
            -round_for_ranking("avg_daily_return"),
            "amfi_code",
        ),
    )
    return summary.agg(
        F.count("*").alias("fund_count"),
        F.max("avg_daily_return").alias("best_avg_daily_return"),
        min_by("fund_name", volatility_sort_key).alias("most_stable_fund"),
    )
