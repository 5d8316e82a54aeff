"""Asset allocation and concentration by fund, category and sector.

Each fund is assigned its fund house's full assets under management (AUM). ``aum`` is either the
fund-level fact table or snapshots by ``fund_house``, which are aggregated before joining to funds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lower, struct, try_divide

from fundlake.functions.parsing import is_finite_positive, parse_date
from fundlake.functions.statistics import round_for_ranking
from fundlake.operators.frames import lookup
from fundlake.settings import UNKNOWN


def top_funds_by_aum(aum: DataFrame, funds: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` fund names by AUM summed over all snapshots, breaking ties by name."""
    totals = aum.groupBy(_get_join_key(aum)).agg(F.sum("total_aum").alias("total_aum"))
    return (
        lookup(funds, totals, _get_join_key(aum))
        .groupBy("fund_name")
        .agg(F.sum("total_aum").alias("total_aum"))
        .orderBy(F.round("total_aum", 2).desc(), "fund_name")
        .limit(top_n)
    )


def category_allocation(aum: DataFrame, funds: DataFrame) -> DataFrame:
    """Sum AUM by category using each fund's latest snapshot, taking the largest on tied dates.

    ``latest_weight`` is the category's share of that AUM. ``portfolio_weight`` divides by the
    total across all snapshot dates instead, so these weights sum to less than 1.
    """
    per_key = aum.groupBy(_get_join_key(aum)).agg(
        F.max(struct("date", "total_aum"))["total_aum"].alias("latest"),
        F.sum("total_aum").alias("all_dates"),
    )
    per_category = (
        lookup(funds, per_key, _get_join_key(aum))
        .groupBy("category")
        .agg(
            F.sum("latest").alias("category_aum"), F.sum("all_dates").alias("all_dates")
        )
    )
    totals = per_category.agg(
        struct(
            F.sum("category_aum").alias("latest"), F.sum("all_dates").alias("all_dates")
        )
    )
    return per_category.withColumn("total", totals.scalar()).select(
        "category",
        "category_aum",
        try_divide("category_aum", "total.all_dates").alias("portfolio_weight"),
        try_divide("category_aum", "total.latest").alias("latest_weight"),
    )


def aum_share(aum: DataFrame, funds: DataFrame, category: str = "equity") -> DataFrame:
    """Compute each fund snapshot's percentage of the category's total AUM on that date."""
    category_funds = _filter_by_category(funds, category)
    # Aggregate and join back, since a window by date would put every fund in one partition. The
    # totals have one row per date, so they are safe to broadcast.
    totals = _aum_totals_by_date(aum, category_funds).select("date", "date_total")
    return (
        category_funds.join(aum, _get_join_key(aum))
        .join(broadcast(totals), "date")
        .selectExpr(
            "amfi_code",
            "date",
            "fund_name",
            "total_aum",
            "try_divide(100 * total_aum, date_total) AS weight_percentage",
        )
    )


def aum_concentration(
    aum: DataFrame, funds: DataFrame, category: str = "equity"
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (0 to 1) of a category's AUM on each date."""
    totals = _aum_totals_by_date(aum, _filter_by_category(funds, category))
    return totals.selectExpr("date", "try_divide(squares, pow(date_total, 2)) AS hhi")


def sector_concentration(holdings: DataFrame) -> DataFrame:
    """Compute the sector count, Herfindahl-Hirschman index and top sector of each raw portfolio.

    Shares are normalised by the total valid weight, as reported weights rarely sum to exactly 100.
    """
    portfolio_keys = ["amfi_code", "portfolio_date"]
    sector_weights = (
        holdings.filter(is_finite_positive(col("weight_pct")))
        .distinct()
        .withColumn("portfolio_date", parse_date(col("portfolio_date")))
        .dropna(subset=portfolio_keys)
        .fillna({"sector": UNKNOWN})
        .groupBy(*portfolio_keys, "sector")
        .agg(F.sum("weight_pct").alias("weight"))
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy(*portfolio_keys))
    top_sector = F.min(struct(-round_for_ranking("share"), "sector", "share"))
    return (
        sector_weights.withColumn("share", share)
        .groupBy(*portfolio_keys)
        .agg(
            count("*").alias("sector_count"),
            F.sum(col("share") * col("share")).alias("sector_hhi"),
            top_sector["sector"].alias("top_sector"),
            top_sector["share"].alias("top_share"),
        )
    )


def _get_join_key(aum: DataFrame) -> str:
    """Return the column that joins AUM snapshots to funds."""
    return "amfi_code" if "amfi_code" in aum.columns else "fund_house"


def _filter_by_category(funds: DataFrame, category: str) -> DataFrame:
    """Filter funds by a case-insensitive substring match on category."""
    return funds.filter(lower("category").contains(category.lower()))


def _aum_totals_by_date(aum: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the funds' total AUM (``date_total``) and sum of squares (``squares``) per date."""
    return (
        aum.join(funds.groupBy(_get_join_key(aum)).count(), _get_join_key(aum))
        .groupBy("date")
        .agg(
            expr("sum(count * total_aum) AS date_total"),
            expr("sum(count * total_aum * total_aum) AS squares"),
        )
    )
