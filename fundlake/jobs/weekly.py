"""Weekly job that optimises all requested portfolios and summarises the latest week."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, struct

from fundlake.jobs import advice
from fundlake.operators import price_reports
from fundlake.operators.frames import in_bounded_tasks
from fundlake.runtime import run_concurrently
from fundlake.sources.results import ResultFolder
from fundlake.sources.warehouse import Warehouse

SUMMARY_OUTPUT = "weekly_summary"
HEADLINE_OUTPUT = "weekly_headline"

# Default values for the headline columns, used when the step that computes them is skipped.
_EMPTY_HEADLINE = {
    "fund_count": "0L",
    "best_avg_daily_return": "CAST(NULL AS double)",
    "most_stable_fund": "CAST(NULL AS string)",
    "portfolios_solved": "0L",
    "portfolios_unsolved": "0L",
    "best_sharpe_ratio": "CAST(NULL AS double)",
}


def publish_weekly_summary(
    spark: SparkSession, warehouse_dir: str, output_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Write and return a per-fund returns summary from ``lookback_days`` before the latest price.

    The date range is inclusive, so the default spans eight days. Rows are written in descending
    order of average daily return.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    end_date = warehouse.latest_price_date() or dt.date.today()
    start_date = end_date - dt.timedelta(days=lookback_days)
    prices = warehouse.table("fact_nav", since=start_date - dt.timedelta(days=1))
    prices = in_bounded_tasks(prices, prices.count(), "amfi_code")
    # Use a sort-merge join: both sides have one row per fund, so broadcasting has no benefit.
    funds = warehouse.table("dim_fund").hint("merge")
    summary = price_reports.weekly_summary(prices, funds, start_date)
    sorted_summary = summary.orderBy(desc("avg_daily_return"), "amfi_code")
    return ResultFolder(spark, output_dir).save_table(SUMMARY_OUTPUT, sorted_summary)


def run_weekly(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    output_dir: str,
    keywords: Sequence[str] | None = None,
    skip_optimizer: bool = False,
    skip_summary: bool = False,
) -> DataFrame:
    """Run the summary and optimiser concurrently, check their outputs exist and return the headline."""
    results = ResultFolder(spark, output_dir)

    def summarise() -> DataFrame:
        summary = publish_weekly_summary(spark, warehouse_dir, output_dir)
        results.require(SUMMARY_OUTPUT)
        return price_reports.weekly_headline(summary)

    def optimise() -> DataFrame:
        portfolios = advice.run_portfolio_optimizer(
            spark, input_dir, output_dir, keywords
        )
        results.require(
            advice.FRONTIER_OUTPUT, advice.SUMMARY_OUTPUT, advice.ALLOCATION_OUTPUT
        )
        return portfolios.agg(
            count_if(col("status") == "ok").alias("portfolios_solved"),
            count_if(col("status") != "ok").alias("portfolios_unsolved"),
            F.max("sharpe_ratio").alias("best_sharpe_ratio"),
        )

    skip_flags = {summarise: skip_summary, optimise: skip_optimizer}
    enabled_steps = [step for step in skip_flags if not skip_flags[step]]
    headline = spark.range(1).selectExpr(
        *(f"{v} AS {name}" for name, v in _EMPTY_HEADLINE.items())
    )
    for metrics in run_concurrently(spark, *enabled_steps):
        metrics_struct = metrics.select(struct("*")).scalar()
        headline = headline.withColumns(
            {name: metrics_struct[name] for name in metrics.columns}
        )
    output_df = results.save_table(HEADLINE_OUTPUT, headline)
    results.require(HEADLINE_OUTPUT)
    return output_df
