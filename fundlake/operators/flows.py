"""Inflow and outflow aggregations over cleaned transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    year,
)

from fundlake.functions.labels import (
    REDEMPTION,
    SIP,
    is_transaction_type,
    sum_amount_for_types,
    totals_by_type,
)
from fundlake.functions.sketches import distinct_sketch
from fundlake.operators.dimensions import with_fund_label
from fundlake.operators.panel import monthly_returns


def sip_yoy_growth(transactions: DataFrame) -> DataFrame:
    """Compute annual SIP inflows and year-over-year growth (null if the prior year had none)."""
    # Emit each total under both its own year and the next to avoid a second scan or a window.
    return (
        transactions.filter(is_transaction_type(SIP))
        .groupBy(year("transaction_date").alias("year"))
        .agg(F.sum("amount").alias("total"))
        .selectExpr(
            "stack(2, year, total, NULL, year + 1, NULL, total) AS (year, own, previous)"
        )
        .groupBy("year")
        .agg(F.max("own").alias("total_sip"), F.max("previous").alias("previous"))
        .filter("total_sip IS NOT NULL")
        .selectExpr(
            "year",
            "total_sip",
            "try_divide(total_sip - previous, previous) AS yoy_growth",
        )
    )


def transactions_by_state(transactions: DataFrame) -> DataFrame:
    """Return transaction count and gross amount per investor state; redemptions are not netted."""
    return transactions.groupBy("state").agg(
        count("*").alias("transactions_count"), F.sum("amount").alias("total_amount")
    )


def ytd_flows(transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Return one row of year-to-date SIP inflows and redemptions; null without transactions."""
    ytd_transactions = transactions.filter(
        col("transaction_date") >= start_of_year(as_of)
    )
    return ytd_transactions.agg(
        sum_amount_for_types(SIP).alias("total_sip_inflows"),
        sum_amount_for_types(REDEMPTION).alias("total_redemptions"),
    )


def start_of_year(day: dt.date) -> dt.date:
    """Return 1 January of the year containing ``day``."""
    return day.replace(month=1, day=1)


def fund_monthly_flows(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute flows, distinct investor count and return per fund and month."""
    flows = transactions.groupBy(
        "amfi_code", trunc("transaction_date", "month").alias("month")
    ).agg(*totals_by_type(), count_distinct("investor_id").alias("investors"))
    return flows.join(
        monthly_returns(prices), ["amfi_code", "month"], "left"
    ).selectExpr(
        "amfi_code",
        "date_format(month, 'yyyy-MM') AS month",
        "sip_amount",
        "lumpsum_amount",
        "redemption_amount",
        "sip_amount + lumpsum_amount - redemption_amount AS net_flow",
        "investors",
        "month_return",
    )


def daily_category_flows(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the transaction count and totals by type for each day and fund category."""
    return (
        with_fund_label(transactions, funds, "category")
        .groupBy("transaction_date", "category")
        .agg(count("*").alias("transactions_count"), *totals_by_type())
    )


def active_investors(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Estimate distinct investors per fund house, by month and overall (period ``all``).

    Only fixed-size HyperLogLog sketches are shuffled. Monthly sketches are merged for the overall
    estimate.
    """
    monthly = (
        with_fund_label(transactions, funds, "fund_house")
        .groupBy("fund_house", trunc("transaction_date", "month").alias("month"))
        .agg(
            count("*").alias("transactions"),
            distinct_sketch("investor_id").alias("sketch"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("fund_house", "period")
        .agg(
            F.sum("transactions").alias("transactions_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_investors"),
        )
    )
