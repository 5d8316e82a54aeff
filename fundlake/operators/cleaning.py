"""Validation of raw prices, transactions, reported performance and index closes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, replace, upper, when

from fundlake.errors import MissingInputError
from fundlake.functions.labels import normalize_kyc_status, normalize_transaction_type
from fundlake.functions.parsing import parse_date, parse_number
from fundlake.operators.frames import (
    prepare_lookup,
    first_per_key,
    first_existing_column,
    lookup,
    with_columns_no_pushdown,
)

# Inclusive bounds, in percent, of an acceptable expense ratio and a plausible one-year return.
EXPENSE_RATIO_RANGE = (0.1, 2.5)
ONE_YEAR_RETURN_RANGE = (-50.0, 100.0)

# Skew threshold. This exceeds a century of daily prices, so a fund above it has duplicate dates.
CROWDED_FUND_ROWS = 50_000


@dataclass(frozen=True)
class ValidationRules:
    """Rules requiring a parseable date and an in-range number, in addition to a fund code.

    The number is read from the first of ``number_columns`` present in the input.
    """

    date_column: str | None
    number_columns: tuple[str, ...]
    in_range: Callable[[Column], Column]


PRICE_RULES = ValidationRules("date", ("nav",), lambda nav: nav > 0)
TRANSACTION_RULES = ValidationRules(
    "transaction_date", ("amount_inr", "amount"), lambda amount: amount > 0
)
PERFORMANCE_RULES = ValidationRules(
    None,
    ("expense_ratio_pct", "expense_ratio"),
    lambda ratio: ratio.between(*EXPENSE_RATIO_RANGE),
)


def screen(raw: DataFrame, rules: ValidationRules) -> DataFrame:
    """Add ``parsed_date``, ``parsed_number`` and ``reason``, the first failed validation rule.

    Cleaning keeps rows with a null reason and the audit reports the rest, so they stay consistent.
    """
    if set(rules.number_columns).isdisjoint(raw.columns):
        raise MissingInputError(f"Missing column: {' or '.join(rules.number_columns)}")
    parsed_columns = {
        "parsed_number": parse_number(first_existing_column(raw, *rules.number_columns))
    }
    reason = when(col("amfi_code").isNull(), "missing_code")
    if rules.date_column:
        parsed_columns["parsed_date"] = parse_date(col(rules.date_column))
        reason = reason.when(col("parsed_date").isNull(), "bad_date")
    number = col("parsed_number")
    reason = reason.when(number.isNull(), "bad_number")
    reason = reason.when(~rules.in_range(number), "out_of_range")
    return with_columns_no_pushdown(raw, parsed_columns).withColumn("reason", reason)


def valid_prices(nav_history: DataFrame) -> DataFrame:
    """``(amfi_code, date, nav, line_no)`` of every usable price, repeats of a day included."""
    return _filter_valid_rows(nav_history, PRICE_RULES).selectExpr(
        "amfi_code", "parsed_date AS date", "parsed_number AS nav", "line_no"
    )


def deduplicate_skewed_funds(prices: DataFrame, fund_codes: DataFrame) -> DataFrame:
    """Deduplicate skewed funds in :func:`valid_prices` output so it is safe to shuffle by fund.

    Skewed funds keep only their first price per date. Row counts come from ``fund_codes``, which
    can be the raw input so that counting requires no parsing.
    """
    row_counts = fund_codes.filter("amfi_code IS NOT NULL").groupBy("amfi_code").count()
    skewed_funds, skewed_count = prepare_lookup(
        row_counts.filter(col("count") > CROWDED_FUND_ROWS).drop("count")
    )
    if not skewed_count:
        return prices
    deduplicated = first_per_key(
        prices.join(skewed_funds, "amfi_code", "semi"), ["amfi_code", "date"]
    )
    return prices.join(skewed_funds, "amfi_code", "anti").unionByName(deduplicated)


def deduplicate_prices(
    nav_history: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the first valid price per fund and date, with its source ``line_no``.

    Duplicates are rare, so map-side aggregation ends up buffering a task's entire input split. If
    ``num_partitions`` is set, repartition by fund first; the result keeps that partitioning.
    """
    prices = valid_prices(nav_history)
    if num_partitions:
        prices = deduplicate_skewed_funds(prices, nav_history).repartition(
            num_partitions, "amfi_code"
        )
    return first_per_key(prices, ["amfi_code", "date"])


def clean_prices(
    nav_history: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """``(amfi_code, date, nav)``: one positive price per fund and day; the first published wins."""
    return deduplicate_prices(nav_history, num_partitions).drop("line_no")


def rejected_prices(nav_history: DataFrame) -> DataFrame:
    """Return rejected raw prices with their ``reason``, including duplicates after the first."""
    dedup_keys = ["amfi_code", "parsed_date"]
    duplicate_dates = (
        _filter_valid_rows(nav_history, PRICE_RULES)
        .groupBy(*dedup_keys)
        .agg(F.min("line_no").alias("first_line"), count("*").alias("prices"))
        .filter("prices > 1")
    )
    duplicate_reason = when(col("line_no") > col("first_line"), "duplicate")
    return (
        lookup(screen(nav_history, PRICE_RULES), duplicate_dates, dedup_keys, "left")
        .select(
            *nav_history.columns, coalesce("reason", duplicate_reason).alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a fund code, a date and a positive amount, and normalise labels.

    Transactions have no ID, so identical rows count as separate payments and are not deduplicated.
    """
    return _filter_valid_rows(transactions, TRANSACTION_RULES).select(
        "investor_id",
        col("parsed_date").alias("transaction_date"),
        "amfi_code",
        normalize_transaction_type(col("transaction_type")).alias("transaction_type"),
        col("parsed_number").alias("amount"),
        "state",
        normalize_kyc_status(col("kyc_status")).alias("kyc_status"),
    )


def rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Return the raw transactions that fail validation, each with its ``reason``."""
    return _rejected(transactions, TRANSACTION_RULES)


def clean_performance(performance: DataFrame) -> DataFrame:
    """Parse reported returns, in percent, for rows with a valid expense ratio.

    Rows with an implausible one-year return are kept and flagged in ``is_anomaly``.
    """
    metrics = _filter_valid_rows(performance, PERFORMANCE_RULES).select(
        "amfi_code",
        *_return_columns(performance),
        col("parsed_number").alias("expense_ratio"),
    )
    is_anomaly = ~col("return_1y").between(*ONE_YEAR_RETURN_RANGE)
    return metrics.withColumn("is_anomaly", when(is_anomaly, 1).otherwise(0))


def rejected_performance(performance: DataFrame) -> DataFrame:
    """Return the raw performance rows that fail validation, each with its ``reason``."""
    return _rejected(performance, PERFORMANCE_RULES)


def deduplicate_listings(listings: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by fund code, selecting ``columns`` from the first row for each code."""
    valid_listings = listings.filter("amfi_code IS NOT NULL").select(
        "amfi_code", "line_no", *columns
    )
    return first_per_key(valid_listings, ["amfi_code"]).drop("line_no")


def expense_ratios(listings: DataFrame) -> DataFrame:
    """Return each fund's first expense ratio in master or performance data, with no range check."""
    ratio = parse_number(
        first_existing_column(listings, *PERFORMANCE_RULES.number_columns)
    )
    return deduplicate_listings(listings, ratio.alias("expense_ratio"))


def reported_returns(performance: DataFrame) -> DataFrame:
    """Select each fund's first reported returns, in percent, regardless of its expense ratio."""
    return deduplicate_listings(performance, *_return_columns(performance))


def clean_benchmarks(indices: DataFrame) -> DataFrame:
    """Return ``(index_name, date, close_value)`` with the mean close per index and date.

    Names are uppercased and stripped of spaces, so ``Nifty 50`` and ``NIFTY50`` are the same index.
    """
    closes = indices.select(
        replace(upper("index_name"), lit(" ")).alias("index_name"),
        parse_date(col("date")).alias("date"),
        parse_number(col("close_value")).alias("close_value"),
    ).dropna()
    return closes.groupBy("index_name", "date").agg(
        avg("close_value").alias("close_value")
    )


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Drop ``line_no`` and deduplicate on all remaining columns."""
    return raw.drop("line_no").distinct()


def _filter_valid_rows(raw: DataFrame, rules: ValidationRules) -> DataFrame:
    # Repeat the amfi_code null check explicitly so that it is pushed down to the scan.
    return screen(raw, rules).filter("amfi_code IS NOT NULL AND reason IS NULL")


def _rejected(raw: DataFrame, rules: ValidationRules) -> DataFrame:
    return (
        screen(raw, rules)
        .filter("reason IS NOT NULL")
        .drop("parsed_date", "parsed_number")
    )


def _return_columns(performance: DataFrame) -> list[Column]:
    column_mapping = {
        f"return_{years}y": f"return_{years}yr_pct" for years in (1, 3, 5)
    }
    return [
        parse_number(first_existing_column(performance, raw_name, name)).alias(name)
        for name, raw_name in column_mapping.items()
    ]
