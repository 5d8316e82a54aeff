"""Streaming and incremental merge queries. Each processes a full raw table into a new location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import arrivals
from fundlake.jobs.warehouse_load import load_tables
from fundlake.plans.defaults import AS_OF
from fundlake.runtime import scratch_dir
from fundlake.sources.raw import RawDatasetReader
from fundlake.sources.schemas import INVESTOR_TRANSACTIONS, NAV_HISTORY, NAV_PAYLOADS
from fundlake.streaming.prices import backfill_daily_prices


def nav_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all NAV payloads and return each scheme's history from its latest valid payload."""
    (landing_path,) = RawDatasetReader(spark, data_dir).require(NAV_PAYLOADS)
    return arrivals.refresh_nav(spark, landing_path, scratch_dir(spark, "refresh"))


def nav_refresh_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the NAV history, replace the fetched funds' prices, and summarise every fund."""
    (landing_path,) = RawDatasetReader(spark, data_dir).require(NAV_PAYLOADS)
    warehouse = load_tables(
        spark, data_dir, scratch_dir(spark, "warehouse"), ["fact_nav"]
    )
    return arrivals.reload_nav(
        spark, landing_path, scratch_dir(spark, "refresh"), warehouse.path
    )


def nav_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the NAV history in batches and return the stored gap-filled daily prices."""
    history = RawDatasetReader(spark, data_dir).read(NAV_HISTORY)
    return backfill_daily_prices(history, scratch_dir(spark, "daily-prices"))


def stream_drawdown_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all prices and return each fund's latest price, peak and drawdowns."""
    (landing_path,) = RawDatasetReader(spark, data_dir).require(NAV_HISTORY)
    return arrivals.monitor_drawdowns(
        spark, landing_path, scratch_dir(spark, "drawdowns")
    )


def stream_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions into the fact table and summarise loaded and rejected records."""
    (landing_path,) = RawDatasetReader(spark, data_dir).require(INVESTOR_TRANSACTIONS)
    return arrivals.load_transactions(
        spark, landing_path, scratch_dir(spark, "transactions")
    )


def stream_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return daily totals per fund category."""
    (landing_path,) = RawDatasetReader(spark, data_dir).require(INVESTOR_TRANSACTIONS)
    return arrivals.track_daily_flows(
        spark, landing_path, data_dir, scratch_dir(spark, "flows")
    )


def stream_sip_status(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Stream all transactions and return each investor's SIP continuity and lapse status."""
    (landing_path,) = RawDatasetReader(spark, data_dir).require(INVESTOR_TRANSACTIONS)
    return arrivals.track_sip_status(
        spark, landing_path, scratch_dir(spark, "sip-status"), as_of
    )
