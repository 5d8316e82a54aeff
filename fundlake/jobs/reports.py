"""Jobs for the standard report pack, risk and investor analytics, and price exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, desc

from fundlake.jobs.controls import compute_control_totals
from fundlake.jobs.inputs import Inputs
from fundlake.operators import (
    assets,
    catalog,
    flows,
    investors,
    panel,
    payloads,
    price_reports,
    reconciliation,
    risk,
    sheets,
)
from fundlake.operators.frames import in_bounded_tasks
from fundlake.runtime import checkpoint, map_concurrently, persisted, run_concurrently
from fundlake.settings import DEFAULT_CONVENTIONS, AnnualisationConventions
from fundlake.sources.results import ResultFolder
from fundlake.sources.schemas import NAV_HISTORY, NAV_PAYLOADS
from fundlake.sources.warehouse import Warehouse

REPORT_PACK_TABLES = (
    "dim_fund",
    "fact_nav",
    "fact_transactions",
    "fact_performance",
    "fact_aum",
)
ANALYTICS_TABLES = ("dim_fund", "fact_nav", "fact_transactions", "fact_aum")
PRICE_TABLES = ("dim_fund", "fact_nav")


class _ReportSpec(NamedTuple):
    rows: DataFrame
    control: Column
    as_csv: bool = False


def run_report_pack(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Write the ten standard reports for ``as_of`` (default: today) and return control totals."""
    as_of = as_of or dt.date.today()
    warehouse = Warehouse(spark, warehouse_dir)
    funds, prices, transactions, performance, aum = map(
        warehouse.table, REPORT_PACK_TABLES
    )
    ytd_transactions = warehouse.table(
        "fact_transactions", since=flows.start_of_year(as_of)
    )
    reports = {
        "top_funds_by_aum": _ReportSpec(
            assets.top_funds_by_aum(aum, funds), col("total_aum")
        ),
        "monthly_avg_nav": _ReportSpec(
            price_reports.monthly_average_nav(prices, funds).orderBy(
                "amfi_code", "month"
            ),
            col("avg_nav"),
        ),
        "sip_yoy_growth": _ReportSpec(
            flows.sip_yoy_growth(transactions).orderBy(desc("year")), col("total_sip")
        ),
        "transactions_by_state": _ReportSpec(
            flows.transactions_by_state(transactions).orderBy(desc("total_amount")),
            col("total_amount"),
        ),
        "low_cost_funds": _ReportSpec(
            catalog.low_cost_funds(performance, funds).orderBy("expense_ratio"),
            col("expense_ratio"),
        ),
        "top_volatile_funds": _ReportSpec(
            price_reports.top_volatile_funds(prices, funds), col("nav_volatility")
        ),
        "lapsed_sip_investors": _ReportSpec(
            investors.find_lapsed_investors(transactions, as_of).orderBy("last_date"),
            col("total_sips"),
        ),
        "ytd_flows": _ReportSpec(
            flows.ytd_flows(ytd_transactions, as_of), col("total_sip_inflows")
        ),
        "category_allocation": _ReportSpec(
            assets.category_allocation(aum, funds).orderBy(desc("category_aum")),
            col("category_aum"),
        ),
        "nav_moving_average": _ReportSpec(
            panel.moving_average(_partition_by_fund(prices)), col("ma_30")
        ),
    }
    return _save(ResultFolder(spark, output_dir), reports)


def run_advanced_analytics(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    conventions: AnnualisationConventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Write the risk, investor and market reports and return their control totals."""
    funds, prices, transactions, aum = map(
        Warehouse(spark, warehouse_dir).table, ANALYTICS_TABLES
    )
    columns = ["amfi_code", "date", "nav", "daily_return"]
    # Persist the panel so the three price analyses share one shuffle by fund.
    with persisted(
        panel.daily_panel(_partition_by_fund(prices)).select(*columns)
    ) as daily_panel:
        returns = daily_panel.filter("daily_return IS NOT NULL")
        rolling_sharpe = risk.rolling_sharpe(returns, conventions=conventions)
        analyses = {
            "tail_risk_report": (risk.tail_risk_report(returns, funds), "cvar_95"),
            "rolling_sharpe": (rolling_sharpe, "sharpe_ratio"),
            "sip_cohorts": (investors.sip_cohorts(transactions), "total_invested"),
            "sip_continuity": (investors.sip_continuity(transactions), "mean_gap_days"),
            "aum_concentration": (assets.aum_concentration(aum, funds), "hhi"),
            "nav_projection_bands": (risk.projection_bands(daily_panel), "p50"),
        }
        reports = {
            name: _ReportSpec(df, F.abs(measure), as_csv=name == "tail_risk_report")
            for name, (df, measure) in analyses.items()
        }
        return _save(ResultFolder(spark, output_dir), reports)


def publish_tail_risk(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build ``tail_risk_report`` directly from the raw inputs, write it as CSV and return it."""
    inputs = Inputs(spark, input_dir)
    report = checkpoint(risk.tail_risk_report(inputs.returns(), inputs.funds()))
    ResultFolder(spark, output_dir).publish({"tail_risk_report": report})
    return report


def publish_filter_options(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the dashboard's ``filter_combinations`` and ``fund_facets``, and return the facets."""
    funds = Inputs(spark, input_dir).funds()
    results = ResultFolder(spark, output_dir)
    facets, _ = run_concurrently(
        spark,
        lambda: results.save_table("fund_facets", catalog.fund_facets(funds)),
        lambda: results.save_table(
            "filter_combinations", catalog.filter_combinations(funds)
        ),
    )
    return facets


def publish_returns_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    codes: Sequence[int] | None = None,
) -> DataFrame:
    """Write ``returns_matrix`` as CSV with one row per date and one column per fund, and return it.

    All funds are included unless ``codes`` is given. Funds with no returns are omitted.
    """
    prices = Inputs(spark, input_dir).prices()
    prices = checkpoint(
        prices if codes is None else prices.filter(col("amfi_code").isin(*codes))
    )
    eligible_funds = checkpoint(
        prices.groupBy("amfi_code").count().filter("count > 1").drop("count")
    )
    matrix = checkpoint(
        sheets.returns_matrix(panel.daily_returns(prices), eligible_funds)
    )
    # Only the header row is collected to the driver.
    header = ["date", *map(str, sorted(code for (code,) in eligible_funds.collect()))]
    cells = array_prepend(
        col("returns").cast("array<string>"), col("date").cast("string")
    )
    results = ResultFolder(spark, output_dir)
    results.save_wide_csv("returns_matrix", matrix.orderBy("date"), cells, header)
    return matrix


def reconcile_price_sources(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Reconcile each scheme's latest fetched history with the price file and count the outcomes.

    Dates on which the sources do not match are written to ``unmatched_prices``.
    """
    inputs = Inputs(spark, input_dir)
    inputs.require(NAV_PAYLOADS, NAV_HISTORY)
    latest_payloads = payloads.get_latest_valid_payloads(
        payloads.parse_payloads(inputs.read(NAV_PAYLOADS))
    )
    fetched_prices = checkpoint(
        payloads.fetched_prices(payloads.explode_history(latest_payloads), "fetch_id")
    )
    file_prices = inputs.prices(fetched_prices.select("amfi_code").distinct())
    comparison_df = checkpoint(
        reconciliation.compare_sources(fetched_prices, file_prices)
    )
    unmatched_df = comparison_df.filter(col("outcome") != reconciliation.MATCHED)
    ResultFolder(spark, output_dir).save_table("unmatched_prices", unmatched_df)
    return reconciliation.summarise_outcomes(comparison_df)


def _partition_by_fund(stored_prices: DataFrame) -> DataFrame:
    """Repartition stored prices by fund into partitions small enough to sort in memory."""
    return in_bounded_tasks(stored_prices, stored_prices.count(), "amfi_code")


def _save(results: ResultFolder, reports: dict[str, _ReportSpec]) -> DataFrame:
    def save_report(name: str) -> DataFrame:
        report = reports[name]
        return (results.save_csv if report.as_csv else results.save_table)(
            name, report.rows
        )

    saved_reports = dict(
        zip(reports, map_concurrently(results.spark, save_report, reports))
    )
    return compute_control_totals(
        saved_reports, {name: report.control for name, report in reports.items()}
    )
