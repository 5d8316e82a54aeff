"""Assets under management (AUM) and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs.inputs import Inputs
from fundlake.operators import assets
from fundlake.sources.schemas import PORTFOLIO_HOLDINGS


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five fund names by AUM, summed over all snapshots."""
    inputs = Inputs(spark, data_dir)
    return assets.top_funds_by_aum(inputs.house_aum(), inputs.funds())


def category_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUM and weight per category from each fund's latest snapshot."""
    inputs = Inputs(spark, data_dir)
    return assets.category_allocation(inputs.house_aum(), inputs.funds())


def equity_aum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equity fund's percentage of equity AUM per snapshot date."""
    inputs = Inputs(spark, data_dir)
    return assets.aum_share(inputs.house_aum(), inputs.funds())


def aum_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of equity AUM per snapshot date."""
    inputs = Inputs(spark, data_dir)
    return assets.aum_concentration(inputs.house_aum(), inputs.funds())


def holdings_sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sector concentration of each fund's stock holdings."""
    return assets.sector_concentration(Inputs(spark, data_dir).read(PORTFOLIO_HOLDINGS))
