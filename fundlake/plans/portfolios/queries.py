"""Portfolio selection, evaluation and optimisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import advice
from fundlake.jobs.inputs import Inputs
from fundlake.operators import cleaning, selection
from fundlake.runtime import scratch_dir
from fundlake.sources.schemas import (
    ADVICE_REQUESTS,
    FUND_MASTER,
    FUND_UNIVERSES,
    NAV_HISTORY,
)


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five funds per keyword request, filling any shortfall from funds with prices."""
    inputs = Inputs(spark, data_dir)
    prices = cleaning.valid_prices(inputs.read(NAV_HISTORY))
    requests = inputs.read(ADVICE_REQUESTS)
    master = inputs.read(FUND_MASTER)
    return selection.select_universes(requests, master, prices)


def efficient_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each universe's 50-point efficient frontier and list universes with no solution."""
    return advice.publish_frontiers(spark, data_dir, scratch_dir(spark, "frontiers"))


def portfolio_optimizer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select funds for each keyword request, optimise the portfolios and publish the results."""
    return advice.run_portfolio_optimizer(
        spark, data_dir, scratch_dir(spark, "portfolios")
    )


def frontier_weight_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two sheets per solved request, with weights by fund name, and return their cells."""
    return advice.publish_weight_sheets(spark, data_dir, scratch_dir(spark, "sheets"))


def _load_universes_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read(FUND_UNIVERSES), inputs.prices()
