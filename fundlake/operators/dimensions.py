"""Build the star schema's dimension tables and join them to fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from fundlake.functions.parsing import parse_date, parse_number
from fundlake.operators.cleaning import deduplicate_listings
from fundlake.operators.frames import first_existing_column, lookup, union_all
from fundlake.settings import UNKNOWN

# Source columns in the fund master for each attribute, in order of preference.
ATTRIBUTE_SOURCES = {
    "fund_name": ("scheme_name", "fund_name"),
    "fund_house": ("fund_house",),
    "category": ("category",),
    "risk_level": ("risk_category", "risk_grade"),
}


def build_dim_fund(master: DataFrame, *extra_attributes: str) -> DataFrame:
    """Build one row per fund code with its name, house, category, risk level and extra attributes.

    Values come from the first row for each code. Null or missing attributes default to ``Unknown``.
    """
    attributes = (*ATTRIBUTE_SOURCES, *extra_attributes)
    return deduplicate_listings(
        master, *(resolve_attribute(master, name) for name in attributes)
    )


def resolve_attribute(master: DataFrame, name: str) -> Column:
    """Resolve a fund attribute from its first existing source column, defaulting to ``Unknown``."""
    return _coalesce_unknown(
        first_existing_column(master, *ATTRIBUTE_SOURCES.get(name, (name,)))
    ).alias(name)


def join_fund_attributes(
    df: DataFrame, funds: DataFrame, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join fund attributes (all by default). An ``inner`` join drops codes missing from the master.

    There is no broadcast hint because the dimension grows with the number of funds. Spark
    broadcasts it while it is small enough, and otherwise shuffles and splits skewed partitions.
    """
    fund_attributes = funds.select("amfi_code", *(attributes or ATTRIBUTE_SOURCES))
    return lookup(df, fund_attributes, "amfi_code", how)


def with_fund_label(df: DataFrame, funds: DataFrame, name: str) -> DataFrame:
    """Add one fund attribute for grouping or labelling, using ``Unknown`` for unmatched codes."""
    return join_fund_attributes(df, funds, name).withColumn(
        name, _coalesce_unknown(col(name))
    )


def build_dim_date(
    prices: DataFrame, transactions: DataFrame, house_aum: DataFrame
) -> DataFrame:
    """Build the date dimension, with calendar attributes for every date a fact can reference.

    Covers all dates between each fund's first and last price, cleaned transaction dates and
    parseable raw AUM snapshot dates. ``prices`` does not need to be deduplicated or forward-filled.
    """
    transaction_dates = transactions.select(col("transaction_date").alias("date_id"))
    snapshot_dates = house_aum.select(parse_date(col("date")).alias("date_id")).dropna()
    dates = union_all([panel_days(prices), transaction_dates, snapshot_dates])
    return with_date_attributes(dates.distinct())


def panel_days(prices: DataFrame) -> DataFrame:
    """Return every ``date_id`` between any fund's first and last price. May contain duplicates."""
    return (
        prices.groupBy("amfi_code")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .groupBy("first_date")
        .agg(F.max("last_date").alias("last_date"))
        .select(explode(sequence("first_date", "last_date")).alias("date_id"))
    )


def with_date_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension's calendar attributes for each ``date_id``."""
    return dates.selectExpr(
        "date_id",
        "day(date_id) AS day",
        "month(date_id) AS month",
        "year(date_id) AS year",
        "quarter(date_id) AS quarter",
        "CAST(weekday(date_id) >= 5 AS int) AS is_weekend",
    )


def build_fact_aum(house_aum: DataFrame, funds: DataFrame) -> DataFrame:
    """``(amfi_code, date, total_aum)``: each snapshot of a house, once for each of its funds.

    Assets are only reported per house, and every fund carries its house's whole amount. Sums over
    funds therefore overstate the market and are only good for comparing funds and categories.
    """
    snapshots = clean_house_aum(house_aum)
    return funds.join(snapshots, "fund_house").select("amfi_code", "date", "total_aum")


def clean_house_aum(house_aum: DataFrame) -> DataFrame:
    """Parse raw snapshots into ``(fund_house, date, total_aum)``, dropping rows with any null."""
    return house_aum.select(
        "fund_house",
        parse_date(col("date")).alias("date"),
        parse_number(col("aum_crore")).alias("total_aum"),
    ).dropna()


def _coalesce_unknown(value: Column) -> Column:
    return coalesce(value, lit(UNKNOWN))
