"""Layouts of the streaming sink tables and the functions that merge each table's batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import investors, payloads
from fundlake.operators.frames import first_per_key
from fundlake.operators.updates import replace_rows
from fundlake.sources import files
from fundlake.sources.batch_folders import BatchTable, TableLayout
from fundlake.sources.schemas import (
    CSV_DATASETS,
    FILE_AND_LINE_TYPE,
    INVESTOR_TRANSACTIONS,
    Dataset,
)
from fundlake.sources.warehouse import DAILY_PRICES_LAYOUT

FAILED_FETCHES_TABLE = "failed_fetches"

_FLOW_SUM_COLUMNS = (
    "transactions_count",
    "sip_amount",
    "lumpsum_amount",
    "redemption_amount",
)


def _union_batches(earlier: DataFrame, batches: DataFrame) -> DataFrame:
    return earlier.unionByName(batches.drop("batch"))


def _merge_latest_histories(earlier: DataFrame, batches: DataFrame) -> DataFrame:
    return payloads.newest(_union_batches(earlier, batches))


def _merge_first_prices(earlier: DataFrame, batches: DataFrame) -> DataFrame:
    return first_per_key(
        _union_batches(earlier, batches), ["year", "amfi_code", "date"]
    )


def _merge_daily_flows(earlier: DataFrame, batches: DataFrame) -> DataFrame:
    grouped = _union_batches(earlier, batches).groupBy("transaction_date", "category")
    return grouped.agg(*(F.sum(name).alias(name) for name in _FLOW_SUM_COLUMNS))


def _merge_investor_activity(earlier: DataFrame, batches: DataFrame) -> DataFrame:
    return investors.merge_sip_activity(_union_batches(earlier, batches))


def get_records_table_name(dataset_name: str) -> str:
    """Return the name of the table that stores the records from a dataset's CSV drops."""
    return f"{dataset_name}_records"


def _build_raw_records_layout(dataset: Dataset) -> TableLayout:
    columns_ddl = ", ".join(f"{name} string" for name in dataset.columns)
    return TableLayout(
        f"delivery bigint, file string, place bigint, {columns_ddl}, other_values map<string, string>"
    )


LAYOUTS = {
    # One row per scheme, so a NAV history and its fetch metadata are always updated together.
    "nav_histories": TableLayout(
        "scheme_code bigint, fetch_id bigint, scheme_name string, fetched_at timestamp, "
        "history array<struct<date: string, nav: string>>",
        _merge_latest_histories,
        sorted_by=("scheme_code",),
    ),
    FAILED_FETCHES_TABLE: TableLayout(
        "fetch_id bigint, scheme_code bigint, scheme_name string, fetched_at timestamp, "
        "status_code int, problem string"
    ),
    "daily_prices": DAILY_PRICES_LAYOUT,
    # line_no is the tiebreaker when deduplicating prices for the same fund and date.
    "published_prices": TableLayout(
        f"amfi_code bigint, date date, nav double, line_no {FILE_AND_LINE_TYPE}",
        _merge_first_prices,
        dated_by="date",
        sorted_by=("amfi_code", "date"),
    ),
    "yearly_drawdowns": TableLayout(
        "amfi_code bigint, year int, price_count bigint, last_date date, last_nav double, "
        "peak_nav double, lowest_nav double, max_drawdown double",
        partial(replace_rows, key=["amfi_code", "year"]),
    ),
    "drawdowns": TableLayout(
        "amfi_code bigint, price_count bigint, last_date date, last_nav double, peak_nav double, "
        "current_drawdown double, max_drawdown double",
        partial(replace_rows, key=["amfi_code"]),
    ),
    "rejected_transactions": TableLayout(
        f"{INVESTOR_TRANSACTIONS.raw_schema}, reason string"
    ),
    "daily_flows": TableLayout(
        "transaction_date date, category string, transactions_count bigint, sip_amount double, "
        "lumpsum_amount double, redemption_amount double",
        _merge_daily_flows,
    ),
    "sip_status": TableLayout(
        "investor_id string, total_sips bigint, first_date date, last_date date, "
        "mean_gap_days double",
        _merge_investor_activity,
    ),
    "drop_ledger": TableLayout(
        "dataset string, drop_folder string, file string, record_count bigint, "
        "multiline_count bigint, fund_count bigint, valid_count bigint, measure_total double"
    ),
    **{
        get_records_table_name(dataset.name): _build_raw_records_layout(dataset)
        for dataset in CSV_DATASETS
    },
}


def open_table(spark: SparkSession, store_dir: str, name: str) -> BatchTable:
    """Open the named table under ``store_dir`` using its layout from ``LAYOUTS``."""
    return BatchTable(spark, files.join(store_dir, name), LAYOUTS[name])
