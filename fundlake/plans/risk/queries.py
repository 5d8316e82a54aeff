"""Drawdown, tail risk and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import reports
from fundlake.jobs.inputs import Inputs
from fundlake.operators import panel, risk
from fundlake.runtime import scratch_dir


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily drawdown from its running peak."""
    return panel.drawdown_series(Inputs(spark, data_dir).prices())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum drawdown, with its peak and trough dates."""
    return risk.max_drawdown(Inputs(spark, data_dir).panel())


def tail_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 95% value at risk (VaR) and expected shortfall for each fund in the fund master."""
    return reports.publish_tail_risk(spark, data_dir, scratch_dir(spark, "tail-risk"))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each fund's returns breached the previous year's VaR."""
    return risk.var_backtest(Inputs(spark, data_dir).returns())


def approx_category_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95% VaR of each category's pooled returns, by year."""
    inputs = Inputs(spark, data_dir)
    return risk.category_value_at_risk(inputs.returns(), inputs.funds())


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's Sharpe ratio over a rolling window of 90 daily returns."""
    return risk.rolling_sharpe(Inputs(spark, data_dir).returns())


def nav_projection_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each fund's median price and 90% band over the next five years of trading days."""
    return risk.projection_bands(Inputs(spark, data_dir).panel())
