"""Price reports and the fund screener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import ingestion, reports
from fundlake.jobs.inputs import Inputs
from fundlake.operators import catalog, price_repair, price_reports
from fundlake.plans.defaults import MAINSTREAM_FUNDS
from fundlake.runtime import scratch_dir
from fundlake.sources.schemas import ADVICE_REQUESTS


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly average NAV of each fund in the fund master."""
    inputs = Inputs(spark, data_dir)
    return price_reports.monthly_average_nav(inputs.daily_prices(), inputs.funds())


def top_volatile_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three funds in the fund master with the most volatile NAV level."""
    inputs = Inputs(spark, data_dir)
    return price_reports.top_volatile_funds(inputs.daily_prices(), inputs.funds())


def nav_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely decimal-shift errors, unit splits and prices that follow a long gap."""
    return price_repair.detect_price_anomalies(Inputs(spark, data_dir).prices())


def nav_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish prices corrected for decimal-shift errors and adjusted for unit splits."""
    return ingestion.publish_repaired_prices(
        spark, data_dir, scratch_dir(spark, "repaired")
    )


def nav_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the prices a reload would confirm, restate, add or drop for each fetched fund.

    Also writes the date-level details.
    """
    return reports.reconcile_price_sources(
        spark, data_dir, scratch_dir(spark, "reconciliation")
    )


def low_cost_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds in the fund master with a reported expense ratio below 1%, lowest first."""
    inputs = Inputs(spark, data_dir)
    return catalog.low_cost_funds(inputs.performance(), inputs.funds()).orderBy(
        "expense_ratio"
    )


def nav_trends(
    spark: SparkSession,
    data_dir: str,
    fund_filter: catalog.FundFilter = MAINSTREAM_FUNDS,
) -> DataFrame:
    """Return daily prices for funds filtered by category, risk level and name."""
    inputs = Inputs(spark, data_dir)
    selected_funds = fund_filter.apply(inputs.funds())
    return price_reports.nav_trends(inputs.daily_prices(selected_funds), selected_funds)


def fund_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the options for the three fund filters and return the fund count per option."""
    return reports.publish_filter_options(
        spark, data_dir, scratch_dir(spark, "filters")
    )


def fund_filter_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combinations of name, category and risk level that match at least one fund."""
    return catalog.filter_combinations(Inputs(spark, data_dir).funds())


def recommend_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three funds per advice request, matching its stated risk appetite."""
    inputs = Inputs(spark, data_dir)
    return catalog.recommend_by_risk_appetite(
        inputs.read(ADVICE_REQUESTS), inputs.funds()
    )
