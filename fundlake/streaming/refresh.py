"""Sync stored histories and the warehouse with the latest responses from the price service."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, current_timestamp, lit, max_by, when

from fundlake.operators import dimensions, payloads
from fundlake.operators.frames import in_bounded_tasks, join_lookup
from fundlake.runtime import (
    checkpoint,
    checkpoint_counting,
    persisted,
    run_concurrently,
)
from fundlake.sources import files
from fundlake.sources.batch_folders import BatchTable
from fundlake.sources.warehouse import Warehouse, build_final_daily_prices
from fundlake.streaming.runner import FileSource
from fundlake.streaming.stores import FAILED_FETCHES_TABLE, open_table

log = logging.getLogger(__name__)

RUN_LOG_TABLE = "run_log"


def refresh_histories(
    arrivals: FileSource, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Refresh each scheme's history from its latest valid payload and return all stored rows.

    Each batch appends its latest payloads without reading the store. A payload replaces a scheme's
    entire history unless a newer one is already stored. Invalid payloads are recorded in
    ``failed_fetches`` and otherwise ignored. Each run adds a row to ``run_log``.
    """
    history_table = open_table(arrivals.spark, store_dir, "nav_histories")
    failure_table = open_table(arrivals.spark, store_dir, FAILED_FETCHES_TABLE)
    num_batches = 0

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        nonlocal num_batches
        with persisted(payloads.parse_payloads(raw_df)) as parsed_df:
            run_concurrently(
                raw_df.sparkSession,
                lambda: history_table.append(
                    payloads.get_latest_valid_payloads(parsed_df), batch_id
                ),
                lambda: _record_failures(parsed_df, failure_table, batch_id),
            )
        num_batches += 1

    started_at, outcome = dt.datetime.now(dt.UTC), "failed"
    try:
        arrivals.run(
            process_batch,
            store_dir,
            "nav_histories",
            interval,
            [history_table, failure_table],
        )
        outcome = "succeeded"
    finally:
        _log_run(arrivals.spark, store_dir, started_at, outcome, num_batches)
    return payloads.explode_history(history_table.read()).select(
        "scheme_code", "position", "date", "nav", "fetch_id", "scheme_name"
    )


def refresh_and_reload(
    arrivals: FileSource, store_dir: str, warehouse_dir: str
) -> DataFrame:
    """Refresh histories, overwrite those funds in ``fact_nav``, and return a per-fund summary.

    Stored prices record their fetch ID, so fetches that are already loaded are skipped. A run with
    no new data writes no prices, while a rerun completes an interrupted load or restores prices
    after a rebuild.
    """
    warehouse = Warehouse(arrivals.spark, warehouse_dir)
    warehouse.require("fact_nav")
    refresh_histories(arrivals, store_dir)
    histories_df = open_table(arrivals.spark, store_dir, "nav_histories").read()
    loaded_df = warehouse.fetched_funds().selectExpr(
        "amfi_code AS scheme_code", "try_cast(version AS bigint) AS fetch_id"
    )
    pending_df = payloads.explode_history(
        join_lookup(histories_df, loaded_df, loaded_df.columns, "anti")
    )
    pending_df = pending_df.withColumn("version", col("fetch_id").cast("string"))
    _overwrite_fund_prices(warehouse, _extract_versioned_prices(pending_df))

    source = when(F.count("version") > 0, "fetch").otherwise("file")
    return (
        warehouse.storage("fact_nav")
        .read()
        .groupBy("amfi_code")
        .agg(
            source.alias("source"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("day_count"),
            max_by("nav", "date").alias("last_nav"),
            avg("nav").alias("mean_nav"),
        )
    )


def load_history_files(arrivals: FileSource, warehouse_dir: str) -> None:
    """Overwrite funds' ``fact_nav`` rows with flattened histories that contain a valid price.

    Each file holds the full history of its schemes. If a scheme appears in several files, the one
    whose path sorts last takes precedence, regardless of arrival order.
    """
    warehouse = Warehouse(arrivals.spark, warehouse_dir)
    warehouse.require("fact_nav")

    def process_batch(raw_df: DataFrame, _: int) -> None:
        histories_df = raw_df.selectExpr(
            "*", "line_no.file AS version", "line_no.line AS position"
        )
        prices_df = checkpoint(_extract_versioned_prices(histories_df))
        latest_df = prices_df.groupBy("amfi_code").agg(
            F.max("version").alias("version")
        )
        loaded_df = warehouse.fetched_funds().withColumnRenamed("version", "loaded")
        pending_df = latest_df.join(loaded_df, "amfi_code", "left").filter(
            "loaded IS NULL OR version > loaded"
        )
        _overwrite_fund_prices(
            warehouse, prices_df.join(pending_df, latest_df.columns, "left_semi")
        )

    arrivals.run(process_batch, warehouse_dir, "history_files")


def _extract_versioned_prices(histories_df: DataFrame) -> DataFrame:
    """Return clean prices per scheme and ``version``, with a few whole histories per partition."""
    df = histories_df.select("scheme_code", "version", "position", "date", "nav")
    partitioned_df = in_bounded_tasks(df, df.count(), "scheme_code", "version")
    return payloads.fetched_prices(partitioned_df, "version")


def _overwrite_fund_prices(warehouse: Warehouse, prices_df: DataFrame) -> None:
    """Write the full forward-filled history of each fund in ``prices_df`` as a single batch."""
    prices_df, count = checkpoint_counting(prices_df)
    if count:
        warehouse.add_days(dimensions.panel_days(prices_df))
        partitioned_df = in_bounded_tasks(prices_df, count, "amfi_code")
        warehouse.storage("fact_nav").append(build_final_daily_prices(partitioned_df))


def _record_failures(parsed_df: DataFrame, table: BatchTable, batch_id: int) -> None:
    failed_df = parsed_df.filter("problem IS NOT NULL").drop("history").distinct()
    table.append(failed_df, batch_id)
    if count := failed_df.count():
        log.warning(
            "%d fetches of batch %d were unusable; see %s", count, batch_id, table.path
        )


def _log_run(
    spark: SparkSession,
    store_dir: str,
    started_at: dt.datetime,
    outcome: str,
    num_batches: int,
) -> None:
    entry_df = spark.range(1, numPartitions=1).select(
        lit(started_at).alias("started_at"),
        current_timestamp().alias("ended_at"),
        lit(outcome).alias("outcome"),
        lit(num_batches).alias("batches"),
    )
    entry_df.write.parquet(files.join(store_dir, RUN_LOG_TABLE), mode="append")
