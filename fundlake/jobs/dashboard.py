"""Dashboard queries that read prices for selected funds from the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundlake.operators import catalog, panel, price_reports
from fundlake.operators.dimensions import join_fund_attributes
from fundlake.operators.frames import join_lookup
from fundlake.sources.warehouse import Warehouse

# Number of fund names to show when none are specified.
_DEFAULT_NAME_COUNT = 5


def fund_trends(
    spark: SparkSession,
    warehouse_dir: str,
    categories: Sequence[str] | None = None,
    risk_levels: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return daily prices and their 30-day moving average for funds matching all three filters.

    Defaults to all categories, all risk levels and the first five fund names ordered by category.
    Results are sorted by fund name and date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    funds = warehouse.table("dim_fund")
    prices = warehouse.table("fact_nav")
    if names is None:
        names = [
            row.fund_name
            for row in catalog.filter_combinations(funds).take(_DEFAULT_NAME_COUNT)
        ]
    selected_funds = catalog.FundFilter(categories, risk_levels, names).apply(funds)
    moving_averages = panel.moving_average(
        join_lookup(prices, selected_funds.select("amfi_code"), "amfi_code", "semi")
    )
    trends = join_fund_attributes(
        moving_averages, selected_funds, "fund_name", "category", how="inner"
    )
    return trends.select(
        "amfi_code", "date", "fund_name", "category", "nav", "ma_30"
    ).orderBy("fund_name", "date", "amfi_code")


def fund_trend(spark: SparkSession, warehouse_dir: str, amfi_code: int) -> DataFrame:
    """Return a fund's daily prices and 30-day moving average, even if it is not in the fund master."""
    prices = (
        Warehouse(spark, warehouse_dir)
        .table("fact_nav")
        .filter(col("amfi_code") == amfi_code)
    )
    return panel.moving_average(prices).drop("amfi_code").orderBy("date")


def summarise_selection(
    spark: SparkSession, warehouse_dir: str, fund_filter: catalog.FundFilter
) -> DataFrame:
    """Return NAV summary statistics for the warehouse funds matching the dashboard filters."""
    funds, prices = map(Warehouse(spark, warehouse_dir).table, ("dim_fund", "fact_nav"))
    return price_reports.nav_summary(
        price_reports.nav_trends(prices, fund_filter.apply(funds))
    )
