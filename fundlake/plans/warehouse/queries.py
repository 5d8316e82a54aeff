"""Star schema builds and the reporting jobs that read from the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import dashboard, reports, warehouse_load, weekly
from fundlake.jobs.inputs import Inputs
from fundlake.operators import price_reports
from fundlake.operators.catalog import FundFilter
from fundlake.plans.defaults import AS_OF, MAINSTREAM_FUNDS
from fundlake.runtime import scratch_dir
from fundlake.sources.warehouse import Warehouse

QUARTERLY_TOTALS_BY_HOUSE = """
SELECT fund_house,
       year(transaction_date) AS year,
       quarter(transaction_date) AS quarter,
       transaction_type,
       count(*) AS transactions_count,
       sum(amount) AS total_amount
FROM fact_transactions JOIN dim_fund USING (amfi_code)
WHERE category = :category AND kyc_status = :kyc_status
GROUP BY ALL
"""


def build_dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fund dimension: one row per fund code with name, house, category and risk level."""
    return Inputs(spark, data_dir).funds()


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from all price, transaction and AUM snapshot dates."""
    return warehouse_load.build_date_dimension(Inputs(spark, data_dir))


def build_fact_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the AUM fact table, repeating each fund house's snapshots for each of its funds."""
    return Inputs(spark, data_dir).fund_aum()


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate all six tables and return a summary of each."""
    return warehouse_load.rebuild_warehouse(
        spark, data_dir, scratch_dir(spark, "warehouse")
    )


def warehouse_sql_query(
    spark: SparkSession,
    data_dir: str,
    category: str = "Equity",
    kyc_status: str = "Verified",
) -> DataFrame:
    """Query quarterly transaction totals per fund house using parameterised SQL."""
    warehouse = _load_warehouse(spark, data_dir, ["dim_fund", "fact_transactions"])
    parameters = {"category": category, "kyc_status": kyc_status}
    return warehouse.sql(QUARTERLY_TOTALS_BY_HOUSE, parameters)


def sql_report_pack(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Publish the ten standard warehouse reports with their control totals."""
    warehouse = _load_warehouse(spark, data_dir, reports.REPORT_PACK_TABLES)
    return reports.run_report_pack(
        spark, warehouse.path, scratch_dir(spark, "reports"), as_of
    )


def advanced_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six risk, investor and market analyses with their control totals."""
    warehouse = _load_warehouse(spark, data_dir, reports.ANALYTICS_TABLES)
    return reports.run_advanced_analytics(
        spark, warehouse.path, scratch_dir(spark, "analytics")
    )


def dashboard_fund_summary(
    spark: SparkSession, data_dir: str, selection: FundFilter = MAINSTREAM_FUNDS
) -> DataFrame:
    """Return the price range, mean and standard deviation of the selected funds, by name."""
    warehouse = _load_warehouse(spark, data_dir, reports.PRICE_TABLES)
    return dashboard.summarise_selection(spark, warehouse.path, selection)


def dashboard_fund_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices and 30-day moving averages for the dashboard's default funds."""
    return dashboard.fund_trends(
        spark, _load_warehouse(spark, data_dir, reports.PRICE_TABLES).path
    )


def weekly_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a summary of each fund's daily returns for the latest week in the warehouse."""
    warehouse = _load_warehouse(spark, data_dir, reports.PRICE_TABLES)
    return weekly.publish_weekly_summary(
        spark, warehouse.path, scratch_dir(spark, "weekly")
    )


def weekly_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row weekly summary: fund count, highest mean return and least volatile fund."""
    return price_reports.weekly_headline(weekly_performance_report(spark, data_dir))


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise all requested portfolios, summarise the week, and return key metrics for both."""
    warehouse = _load_warehouse(spark, data_dir, reports.PRICE_TABLES)
    return weekly.run_weekly(
        spark, data_dir, warehouse.path, scratch_dir(spark, "weekly")
    )


def _load_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Warehouse:
    return warehouse_load.load_tables(
        spark, data_dir, scratch_dir(spark, "warehouse"), tables
    )
