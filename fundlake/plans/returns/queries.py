"""The daily panel, returns and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import reports
from fundlake.jobs.inputs import Inputs
from fundlake.operators import cleaning, dimensions, frames, panel, performance
from fundlake.plans.defaults import MAIN_CATEGORIES
from fundlake.runtime import scratch_dir
from fundlake.sources.schemas import SCHEME_PERFORMANCE


def nav_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's price and attributes for every calendar day in its history."""
    inputs = Inputs(spark, data_dir)
    return dimensions.join_fund_attributes(inputs.daily_prices(), inputs.funds())


def nav_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's daily price with its 30-day moving average."""
    return panel.moving_average(Inputs(spark, data_dir).daily_prices())


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return for every calendar day after its first."""
    return Inputs(spark, data_dir).returns()


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each fund's daily returns."""
    return performance.return_summary(Inputs(spark, data_dir).returns())


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the central tendency, dispersion and shape of each fund's daily returns."""
    return performance.return_distribution(Inputs(spark, data_dir).returns())


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each fund's daily returns with 50 equal-width bins."""
    return performance.return_histogram(Inputs(spark, data_dir).returns())


def fund_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's compound annual growth rate over one, three and five years."""
    return performance.compound_growth(Inputs(spark, data_dir).panel())


def sharpe_sortino(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualised Sharpe and Sortino ratios."""
    return performance.sharpe_sortino(Inputs(spark, data_dir).returns())


def pivot_returns_wide(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = MAIN_CATEGORIES
) -> DataFrame:
    """Pivot mean daily returns to one row per date and one column for each of ``categories``."""
    inputs = Inputs(spark, data_dir)
    returns = dimensions.with_fund_label(inputs.returns(), inputs.funds(), "category")
    columns = {category: category.lower() for category in categories}
    return frames.pivot_wide(returns, "date", "category", "daily_return", columns)


def fund_returns_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily returns with one column per fund, and return each date's cells."""
    return reports.publish_returns_matrix(
        spark, data_dir, scratch_dir(spark, "returns")
    )


def reported_vs_computed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile externally reported returns with returns computed from prices."""
    inputs = Inputs(spark, data_dir)
    reported = cleaning.reported_returns(inputs.read(SCHEME_PERFORMANCE))
    return performance.reconcile_returns(inputs.panel(), reported)
