"""SIP investor analytics: payment continuity, lapse detection and cohort analysis."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, when, year

from fundlake.functions.labels import SIP, is_transaction_type


@dataclass(frozen=True)
class SipRules:
    """Thresholds for classifying a SIP investor as lapsed or at risk of lapsing."""

    lapse_min_sips: int = 3
    lapse_days: int = 45
    continuity_min_sips: int = 6
    max_mean_gap_days: float = 35

    def lapsed(self, as_of: dt.date) -> Column:
        """Return a predicate on :func:`sip_activity` for regular investors who stopped paying."""
        is_inactive = col("last_date") <= as_of - dt.timedelta(days=self.lapse_days)
        return (col("total_sips") >= self.lapse_min_sips) & is_inactive

    def status(self) -> Column:
        """Label a :func:`sip_activity` row ``at-risk`` or ``active``; null with too few SIPs."""
        label = when(col("mean_gap_days") > self.max_mean_gap_days, "at-risk")
        return when(
            col("total_sips") >= self.continuity_min_sips, label.otherwise("active")
        )


DEFAULT_RULES = SipRules()


def filter_identified_sips(transactions: DataFrame) -> DataFrame:
    """Return SIP transactions with a non-null ``investor_id``."""
    return transactions.filter(
        is_transaction_type(SIP) & col("investor_id").isNotNull()
    )


def sip_activity(sips: DataFrame) -> DataFrame:
    """Compute each investor's SIP count, first and last dates, and mean gap between payments.

    Consecutive gaps sum to the last date minus the first, so no per-investor sort is needed. That
    makes this a plain aggregate, safe from pooled-account skew and usable in streaming queries.
    """
    payment_date = col("transaction_date")
    return merge_sip_activity(
        sips.withColumns(
            {
                "total_sips": lit(1),
                "first_date": payment_date,
                "last_date": payment_date,
            }
        )
    )


def merge_sip_activity(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial :func:`sip_activity` aggregates into one row per investor."""
    return (
        partial_aggregates.groupBy("investor_id")
        .agg(
            F.sum("total_sips").alias("total_sips"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn(
            "mean_gap_days",
            expr("try_divide(datediff(last_date, first_date), total_sips - 1)"),
        )
    )


def find_lapsed_investors(
    transactions: DataFrame, as_of: dt.date, rules: SipRules = DEFAULT_RULES
) -> DataFrame:
    """Return regular investors whose SIPs have lapsed. Null IDs are grouped as one investor."""
    activity = sip_activity(transactions.filter(is_transaction_type(SIP)))
    return activity.filter(rules.lapsed(as_of)).select(
        "investor_id", "total_sips", "last_date"
    )


def sip_continuity(
    transactions: DataFrame, rules: SipRules = DEFAULT_RULES
) -> DataFrame:
    """Return each regular investor's mean gap between payments and continuity status."""
    return (
        sip_activity(filter_identified_sips(transactions))
        .select("investor_id", "mean_gap_days", rules.status().alias("status"))
        .filter("status IS NOT NULL")
    )


def sip_cohorts(transactions: DataFrame) -> DataFrame:
    """Compute the mean SIP, total invested and top fund by SIP count per start-year cohort."""
    plans = (
        filter_identified_sips(transactions)
        .groupBy("investor_id", "amfi_code")
        .agg(
            F.min(year("transaction_date")).alias("year"),
            count("*").alias("sips"),
            F.sum("amount").alias("amount"),
        )
    )
    top_fund = min_by("amfi_code", struct(-col("sips"), "amfi_code"))
    return (
        _with_cohort(plans)
        .groupBy("first_tx_year", "amfi_code")
        .agg(F.sum("sips").alias("sips"), F.sum("amount").alias("amount"))
        .groupBy("first_tx_year")
        .agg(
            (F.sum("amount") / F.sum("sips")).alias("avg_sip_amount"),
            F.sum("amount").alias("total_invested"),
            top_fund.alias("amfi_code"),
        )
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute the annual retention rate and SIP total for each start-year cohort."""
    investor_years = (
        filter_identified_sips(transactions)
        .groupBy("investor_id", year("transaction_date").alias("year"))
        .agg(F.sum("amount").alias("amount"))
    )
    # Every investor is active in their cohort's first year, so the maximum is the cohort size.
    cohort_size = F.max("active_investors").over(Window.partitionBy("first_tx_year"))
    return (
        _with_cohort(investor_years)
        .groupBy("first_tx_year", "year")
        .agg(count("*").alias("active_investors"), F.sum("amount").alias("total_sip"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "first_tx_year",
            "year",
            "cohort_size",
            "active_investors",
            "active_investors / cohort_size AS retention",
            "total_sip",
        )
    )


def _with_cohort(totals: DataFrame) -> DataFrame:
    """Add each investor's earliest ``year`` to totals pre-aggregated by year or by fund."""
    return totals.withColumn(
        "first_tx_year", F.min("year").over(Window.partitionBy("investor_id"))
    )
