"""Scheduler entry points that process all available files in a landing directory, then exit.

Files may be CSV or Parquet. With a trigger ``interval`` such as ``"5 minutes"``, a job runs
continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs.inputs import Inputs
from fundlake.sources import files
from fundlake.sources.schemas import (
    FETCHED_HISTORIES,
    INVESTOR_TRANSACTIONS,
    NAV_HISTORY,
    NAV_PAYLOADS,
)
from fundlake.sources.warehouse import Warehouse
from fundlake.streaming import prices, refresh, transactions
from fundlake.streaming.runner import create_file_source

_MONTHLY_CONTENTS_SQL = """
WITH facts AS (
    SELECT 'fact_nav' AS table_name, amfi_code, date, nav AS measure FROM fact_nav
    UNION ALL
    SELECT 'fact_transactions', amfi_code, transaction_date, amount FROM fact_transactions
),
fund_months AS (
    SELECT table_name, trunc(date, 'month') AS month, amfi_code, count(*) AS row_count,
           bit_or(shiftleft(1L, day(date))) AS days, sum(measure) AS measure
    FROM facts
    GROUP BY ALL
)
SELECT table_name,
       date_format(month, 'yyyy-MM') AS month,
       sum(row_count) AS row_count,
       count(*) AS fund_count,
       sum(if(dim_fund.amfi_code IS NULL, row_count, 0)) AS unknown_fund_rows,
       bigint(bit_count(bit_or(days))) AS day_count,
       sum(measure) AS measure_total
FROM fund_months LEFT JOIN dim_fund ON fund_months.amfi_code = dim_fund.amfi_code
GROUP BY ALL
"""


def update_warehouse(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load new transactions, prices and fetched histories into an existing warehouse.

    Each dataset is read from a subdirectory with its name, and skipped if that does not exist yet.
    Returns a monthly summary of both fact tables after the load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require("dim_fund", "fact_nav", "fact_transactions")
    # Load histories before prices, so that an interrupted history load is completed first.
    for dataset, load in (
        (INVESTOR_TRANSACTIONS, transactions.load_transactions),
        (FETCHED_HISTORIES, refresh.load_history_files),
        (NAV_HISTORY, prices.load_prices),
    ):
        if files.exists(spark, dataset_dir := files.join(landing_dir, dataset.name)):
            small_splits = dataset == INVESTOR_TRANSACTIONS
            load(
                create_file_source(
                    spark, dataset, dataset_dir, small_splits=small_splits
                ),
                warehouse_dir,
            )
    return warehouse.sql(_MONTHLY_CONTENTS_SQL)


def refresh_nav(
    spark: SparkSession, landing_dir: str, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Store the latest valid NAV payload for each scheme."""
    source = create_file_source(spark, NAV_PAYLOADS, landing_dir)
    return refresh.refresh_histories(source, store_dir, interval)


def reload_nav(
    spark: SparkSession, landing_dir: str, store_dir: str, warehouse_dir: str
) -> DataFrame:
    """Store the latest NAV payloads and overwrite those funds' prices in the warehouse."""
    source = create_file_source(spark, NAV_PAYLOADS, landing_dir)
    return refresh.refresh_and_reload(source, store_dir, warehouse_dir)


def merge_prices(
    spark: SparkSession, landing_dir: str, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Merge new and late-arriving raw prices into the stored gap-filled daily prices."""
    source = create_file_source(spark, NAV_HISTORY, landing_dir)
    return prices.stream_daily_prices(source, store_dir, interval)


def monitor_drawdowns(
    spark: SparkSession, landing_dir: str, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Update the latest price, peak and drawdowns for funds with new raw prices."""
    source = create_file_source(spark, NAV_HISTORY, landing_dir)
    return prices.monitor_drawdowns(source, store_dir, interval)


def load_transactions(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append new transactions to the warehouse fact table and quarantine invalid rows."""
    source = create_file_source(
        spark, INVESTOR_TRANSACTIONS, landing_dir, small_splits=True
    )
    return transactions.load_transactions(source, warehouse_dir, interval)


def track_daily_flows(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    store_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Add new transactions to the daily totals per category, using the raw fund master."""
    source = create_file_source(spark, INVESTOR_TRANSACTIONS, landing_dir)
    funds = Inputs(spark, input_dir).funds()
    return transactions.track_daily_flows(source, funds, store_dir, interval)


def track_sip_status(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    as_of: dt.date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the continuity and lapse status for investors with new SIP payments."""
    source = create_file_source(spark, INVESTOR_TRANSACTIONS, landing_dir)
    return transactions.track_sip_status(source, store_dir, as_of, interval=interval)
