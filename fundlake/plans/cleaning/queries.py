"""Cleaned inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs.inputs import Inputs
from fundlake.operators import payloads
from fundlake.sources.schemas import NAV_PAYLOADS


def clean_nav_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid price per fund and date."""
    return Inputs(spark, data_dir).prices()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid transactions with normalised type and KYC status."""
    return Inputs(spark, data_dir).transactions()


def clean_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance records with a valid expense ratio, flagging anomalous returns."""
    return Inputs(spark, data_dir).performance()


def clean_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closing value per market index and date, with standardised index names."""
    return Inputs(spark, data_dir).closes()


def fund_expense_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's first reported expense ratio, used for scoring even if out of range."""
    return Inputs(spark, data_dir).expense_ratios()


def flatten_nav_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid NAV API response into one row per date."""
    return payloads.flatten_payloads(Inputs(spark, data_dir).read(NAV_PAYLOADS))


def nav_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scheme's fetch outcomes and identify its current fetch."""
    return payloads.summarise_fetches(Inputs(spark, data_dir).read(NAV_PAYLOADS))
