"""Fund catalog queries: attribute filters, facets, expense ratios and risk appetite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from fundlake.functions.labels import RISK_LEVELS, normalize_risk_appetite
from fundlake.operators.dimensions import join_fund_attributes
from fundlake.operators.frames import top_per_group

FACETS = ("fund_name", "category", "risk_level")


@dataclass(frozen=True)
class FundFilter:
    """Exact-match fund filters. ``None`` disables a filter; an empty list matches nothing."""

    categories: Sequence[str] | None = None
    risk_levels: Sequence[str] | None = None
    names: Sequence[str] | None = None

    def apply(self, funds: DataFrame) -> DataFrame:
        """Return the funds that match all three filters."""
        filters = {
            "category": self.categories,
            "risk_level": self.risk_levels,
            "fund_name": self.names,
        }
        for column, allowed in filters.items():
            if allowed is not None:
                funds = funds.filter(col(column).isin(*allowed))
        return funds


def fund_facets(funds: DataFrame) -> DataFrame:
    """Count the funds for each value of each facet."""
    return (
        funds.unpivot([], list(FACETS), "facet", "facet_value")
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("fund_count"))
    )


def filter_combinations(funds: DataFrame) -> DataFrame:
    """Return the distinct combinations of facet values, sorted by category and name."""
    return (
        funds.select(*FACETS).distinct().orderBy("category", "fund_name", "risk_level")
    )


def low_cost_funds(
    performance: DataFrame, funds: DataFrame, threshold: float = 1.0
) -> DataFrame:
    """Return listed funds whose cleaned expense ratio is below ``threshold`` percent."""
    low_cost = performance.filter(col("expense_ratio") < threshold)
    enriched = join_fund_attributes(low_cost, funds, "fund_name", how="inner")
    return enriched.select("amfi_code", "fund_name", "expense_ratio")


def recommend_by_risk_appetite(
    requests: DataFrame, funds: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the first ``top_n`` funds by code that exactly match each request's risk level."""
    rated_funds = funds.filter(col("risk_level").isin(*RISK_LEVELS))
    # Safe to broadcast: at most ``top_n`` funds for each of the five risk levels.
    candidates = broadcast(
        top_per_group(rated_funds, ["risk_level"], ["amfi_code"], top_n)
    )
    return (
        requests.withColumn("risk_level", normalize_risk_appetite(col("risk_appetite")))
        .join(candidates, "risk_level")
        .select(
            "request_id",
            "position",
            "investor_id",
            "risk_level",
            "amfi_code",
            "fund_name",
            "category",
        )
    )
