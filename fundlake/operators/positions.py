"""Investor positions, returns and realised gains, with each transaction priced at its day's NAV.

The as-of join is an equi-join to forward-filled prices on fund and date. Transactions are first
aggregated per investor, fund and day, which removes skew from pooled accounts and duplicates.
Including the date in the join key spreads a popular fund over many tasks, and adaptive query
execution splits any single day that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    expr,
    struct,
    transform,
)

from fundlake.functions.cash_flows import growth_factor
from fundlake.functions.labels import LUMPSUM, REDEMPTION, SIP, sum_amount_for_types
from fundlake.operators.frames import lookup
from fundlake.operators.investors import filter_identified_sips
from fundlake.operators.panel import forward_fill_prices, latest_prices

DAYS_PER_YEAR = 365

# Sales and gains below these thresholds are treated as rounding error.
MIN_UNITS = 1e-6
MIN_GAIN = 0.005

_HOLDING_KEY = ["investor_id", "amfi_code"]


def investor_positions(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute amounts invested and redeemed, units held and current value per investor and fund.

    Transactions outside a fund's price history contribute only to ``unpriced_count``.
    """
    holdings = (
        _daily_cash_flows(
            transactions.filter("investor_id IS NOT NULL"), prices, "left"
        )
        .groupBy(*_HOLDING_KEY)
        .agg(
            expr("sum(if(nav IS NULL, 0, paid_in)) AS invested"),
            expr("sum(if(nav IS NULL, 0, paid_out)) AS redeemed"),
            expr("sum(if(nav IS NULL, 0, (paid_in - paid_out) / nav)) AS units"),
            expr("sum(if(nav IS NULL, transactions, 0)) AS unpriced_count"),
        )
    )
    return lookup(holdings, latest_prices(prices), "amfi_code", "left").selectExpr(
        *_HOLDING_KEY,
        "invested",
        "redeemed",
        "units",
        "units * last_nav AS current_value",
        "unpriced_count",
    )


def money_weighted_returns(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the annual growth factor (1 + XIRR) of priced SIP payments per investor and fund.

    Each payment schedule has at most one entry per calendar day, regardless of the payment count.
    """
    schedules = (
        _daily_cash_flows(filter_identified_sips(transactions), prices, "inner")
        # Shuffle first: each task has few rows per schedule, so map-side collect_list is wasteful.
        .repartition(*_HOLDING_KEY)
        .groupBy(*_HOLDING_KEY)
        .agg(
            F.sum("transactions").alias("instalments"),
            F.sum("paid_in").alias("invested"),
            F.sum(col("paid_in") / col("nav")).alias("units"),
            collect_list(struct("date", "paid_in")).alias("payments"),
        )
    )
    current_value = col("units") * col("last_nav")
    years_held = transform(
        "payments.date",
        lambda payment_date: datediff("last_date", payment_date) / DAYS_PER_YEAR,
    )
    return lookup(schedules, latest_prices(prices), "amfi_code").select(
        *_HOLDING_KEY,
        "instalments",
        "invested",
        current_value.alias("current_value"),
        growth_factor(col("payments.paid_in"), years_held, current_value).alias(
            "growth_factor"
        ),
    )


def realised_gains(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute proceeds, FIFO cost basis and realised gain for each holding's daily redemptions.

    Purchases are applied before same-day redemptions. Redemptions are capped at the units held, and
    the excess is not matched to later purchases. Unpriced transactions are excluded.

    Cumulative units bought and sold define boundaries that split all purchased units into segments.
    Each segment belongs to the first lot and the first sale that end at or after it. Lots can
    therefore be matched using running sums over at most one row per holding and day, without
    joining sales to lots.
    """
    partition_clause = f"PARTITION BY {', '.join(_HOLDING_KEY)}"
    over_cumulative = (
        f"OVER ({partition_clause} ORDER BY date ROWS UNBOUNDED PRECEDING)"
    )
    descending_window = (
        f"{partition_clause} ORDER BY mark DESC, redeemed IS NULL, date DESC"
    )
    over_backfill = f"IGNORE NULLS OVER ({descending_window} ROWS UNBOUNDED PRECEDING)"
    boundaries = (
        _daily_cash_flows(
            transactions.filter("investor_id IS NOT NULL"), prices, "inner"
        )
        .selectExpr("*", f"sum(paid_in / nav) {over_cumulative} AS bought")
        .selectExpr(
            "*", f"sum(least(paid_out / nav, bought)) {over_cumulative} AS asked"
        )
        # The unfilled quantity is the running maximum of units requested in excess of units bought.
        .selectExpr(
            "*", f"asked - greatest(0, max(asked - bought) {over_cumulative}) AS sold"
        )
        .selectExpr(
            "* EXCEPT (sold)", f"max(least(sold, bought)) {over_cumulative} AS sold"
        )
        .selectExpr(
            *_HOLDING_KEY,
            "date",
            "nav",
            "stack(2, bought, nullif(paid_in, 0), NULL, sold, NULL, nullif(paid_out, 0))"
            " AS (mark, invested, redeemed)",
        )
        .dropna(how="all", subset=["invested", "redeemed"])
    )
    segments = boundaries.selectExpr(
        *_HOLDING_KEY,
        f"mark - lead(mark, 1, 0) OVER ({descending_window}) AS units",
        f"last(if(invested IS NULL, NULL, nav)) {over_backfill} AS purchase_nav",
        f"last(if(redeemed IS NULL, NULL, struct(date, redeemed, nav))) {over_backfill} AS sale",
    )
    sales = (
        segments.filter("sale IS NOT NULL")
        .groupBy(*_HOLDING_KEY, "sale")
        .agg(
            expr(f"if(sum(units) < {MIN_UNITS}, 0, sum(units)) AS units_sold"),
            expr(f"if(sum(units) < {MIN_UNITS}, 0, sum(units * purchase_nav)) AS cost"),
        )
    )
    return sales.selectExpr(
        *_HOLDING_KEY,
        "sale.date AS sale_date",
        "sale.redeemed",
        "units_sold",
        "units_sold * sale.nav AS proceeds",
        "cost",
        f"if(abs(proceeds - cost) < {MIN_GAIN}, 0, proceeds - cost) AS realised_gain",
    )


def _daily_cash_flows(
    transactions: DataFrame, prices: DataFrame, how: str
) -> DataFrame:
    """Aggregate transaction counts and cash flows per investor, fund and date, and join ``nav``."""
    daily_totals = transactions.groupBy(
        *_HOLDING_KEY, col("transaction_date").alias("date")
    ).agg(
        count("*").alias("transactions"),
        sum_amount_for_types(SIP, LUMPSUM).alias("paid_in"),
        sum_amount_for_types(REDEMPTION).alias("paid_out"),
    )
    # Spark's size estimate ignores forward-filled rows, so force a sort-merge join over a broadcast.
    return daily_totals.join(
        forward_fill_prices(prices).hint("merge"), ["amfi_code", "date"], how
    )
