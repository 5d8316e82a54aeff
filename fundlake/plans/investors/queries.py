"""Transactions, systematic investment plans (SIPs) and investor holdings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fundlake.jobs.inputs import Inputs
from fundlake.operators import exposure, flows, investors, positions
from fundlake.plans.defaults import AS_OF
from fundlake.sources.schemas import PORTFOLIO_HOLDINGS


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual SIP inflows and year-over-year growth, latest year first."""
    return flows.sip_yoy_growth(Inputs(spark, data_dir).transactions()).orderBy(
        desc("year")
    )


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and amount by investor state, largest amount first."""
    by_state = flows.transactions_by_state(Inputs(spark, data_dir).transactions())
    return by_state.orderBy(desc("total_amount"))


def ytd_flows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Compare SIP inflows with redemptions for the calendar year to date."""
    return flows.ytd_flows(Inputs(spark, data_dir).transactions(), as_of)


def fund_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's monthly inflows, redemptions, investor count and return."""
    inputs = Inputs(spark, data_dir)
    return flows.fund_monthly_flows(inputs.transactions(), inputs.prices())


def approx_active_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund house's distinct investor count, per month and overall."""
    inputs = Inputs(spark, data_dir)
    return flows.active_investors(inputs.transactions(), inputs.funds())


def lapsed_sip_investors(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find regular investors who have made no SIP payment for 45 days."""
    return investors.find_lapsed_investors(
        Inputs(spark, data_dir).transactions(), as_of
    )


def sip_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regular investor's mean gap between SIP payments, flagged if over 35 days."""
    return investors.sip_continuity(Inputs(spark, data_dir).transactions())


def sip_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average payment, total and top fund per cohort (year of first payment)."""
    return investors.sip_cohorts(Inputs(spark, data_dir).transactions())


def sip_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the investors in each annual cohort who are still paying in each later year."""
    return investors.cohort_retention(Inputs(spark, data_dir).transactions())


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units held and market value per investor and fund."""
    inputs = Inputs(spark, data_dir)
    return positions.investor_positions(inputs.transactions(), inputs.prices())


def sip_money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised money-weighted return of SIP payments per investor and fund."""
    inputs = Inputs(spark, data_dir)
    return positions.money_weighted_returns(inputs.transactions(), inputs.prices())


def investor_realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost basis and realised gain of each redemption using FIFO lot matching."""
    inputs = Inputs(spark, data_dir)
    return positions.realised_gains(inputs.transactions(), inputs.prices())


def investor_stock_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's look-through stock exposure: value, overlap and largest holding."""
    inputs = Inputs(spark, data_dir)
    fund_positions = positions.investor_positions(
        inputs.transactions(), inputs.prices()
    )
    return exposure.stock_exposure(
        fund_positions, exposure.get_latest_holdings(inputs.read(PORTFOLIO_HOLDINGS))
    )
