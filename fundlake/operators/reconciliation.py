"""Reconciliation of fetched price histories against the price file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

MATCHED = "matched"


def compare_sources(fetched_prices: DataFrame, file_prices: DataFrame) -> DataFrame:
    """Return both prices and an ``outcome`` for each fetched fund and date in either source.

    ``fetched_prices`` must have a ``fetch_id`` column. The outcome is ``matched``, ``restated``,
    ``fetch_only`` or ``file_only``. A ``file_only`` row outside the fetched date range is also
    flagged as ``lost``, because a reload would leave that date without a price.
    """
    fund_window = "OVER (PARTITION BY amfi_code)"
    fetched_date = "if(fetched_nav IS NULL, NULL, date)"
    joined = fetched_prices.withColumnRenamed("nav", "fetched_nav").join(
        file_prices.withColumnRenamed("nav", "file_nav"), ["amfi_code", "date"], "full"
    )
    return joined.selectExpr(
        "amfi_code",
        f"max(fetch_id) {fund_window} AS fetch_id",
        "date",
        "fetched_nav",
        "file_nav",
        f"""CASE WHEN file_nav IS NULL THEN 'fetch_only' WHEN fetched_nav IS NULL THEN 'file_only'
            WHEN fetched_nav = file_nav THEN '{MATCHED}' ELSE 'restated' END AS outcome""",
        f"date NOT BETWEEN min({fetched_date}) {fund_window} AND max({fetched_date}) {fund_window} AS lost",
    ).filter("fetch_id IS NOT NULL")


def summarise_outcomes(comparison: DataFrame) -> DataFrame:
    """Return each fund's day count per outcome and largest restatement relative to the file price."""
    outcome = col("outcome")
    relative_diff = F.abs(col("fetched_nav") - col("file_nav")) / col("file_nav")
    return comparison.groupBy("amfi_code", "fetch_id").agg(
        *(
            count_if(outcome == name).alias(f"{name}_days")
            for name in (MATCHED, "restated", "fetch_only", "file_only")
        ),
        count_if("lost").alias("lost_days"),
        F.max(when(outcome == "restated", relative_diff)).alias("largest_change"),
    )
