"""Streaming jobs for raw transactions.

Each micro-batch is aggregated with a batch query, where Spark can split a skewed key, and written
separately as rows or partial aggregates. There is no streaming state, and no micro-batch reads
the output of another.
"""

from __future__ import annotations

import datetime as dt
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from fundlake.operators import cleaning, flows, investors
from fundlake.runtime import persisted, run_concurrently
from fundlake.sources.warehouse import Warehouse
from fundlake.streaming.runner import FileSource
from fundlake.streaming.stores import open_table


def load_transactions(
    arrivals: FileSource, warehouse_dir: str, interval: str | None = None
) -> DataFrame:
    """Append valid rows to the warehouse's ``fact_transactions`` and new dates to ``dim_date``.

    Invalid rows go to ``rejected_transactions`` in the warehouse directory. A missing warehouse is
    created with only that fact table. Return row counts and total amounts for all stored rows by
    year and transaction type, plus a ``Rejected`` row if any were rejected.
    """
    warehouse = Warehouse(arrivals.spark, warehouse_dir)
    if not warehouse.exists():
        warehouse.create_empty("fact_transactions")
    warehouse.require("fact_transactions")
    rejected_table = open_table(arrivals.spark, warehouse_dir, "rejected_transactions")

    def append_valid(raw_df: DataFrame, batch_id: int) -> None:
        valid_df = cleaning.clean_transactions(raw_df)
        # Without a date dimension the rows are read only once, so there is no need to persist.
        with (
            persisted(valid_df)
            if "dim_date" in warehouse.table_names()
            else nullcontext()
        ):
            warehouse.add_days(
                valid_df.select(col("transaction_date").alias("date_id"))
            )
            warehouse.storage("fact_transactions").append(valid_df, batch_id)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            raw_df.sparkSession,
            lambda: append_valid(raw_df, batch_id),
            lambda: rejected_table.append(
                cleaning.rejected_transactions(raw_df), batch_id
            ),
        )

    sink_tables = [warehouse.storage("fact_transactions"), rejected_table]
    arrivals.run(
        process_batch, warehouse_dir, "fact_transactions", interval, sink_tables
    )
    rejected_df = rejected_table.read().select(
        lit("Rejected").alias("transaction_type")
    )
    return (
        warehouse.table("fact_transactions")
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(year("transaction_date").alias("year"), "transaction_type")
        .agg(count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
    )


def track_daily_flows(
    arrivals: FileSource,
    funds_df: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return ``daily_flows``, the totals per day and fund category."""
    flows_table = open_table(arrivals.spark, store_dir, "daily_flows")

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        flows_table.append(
            flows.daily_category_flows(cleaning.clean_transactions(raw_df), funds_df),
            batch_id,
        )

    arrivals.run(process_batch, store_dir, "daily_flows", interval, [flows_table])
    return flows_table.read()


def track_sip_status(
    arrivals: FileSource,
    store_dir: str,
    as_of: dt.date | None = None,
    rules: investors.SipRules = investors.DEFAULT_RULES,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each investor's activity in ``sip_status`` and return it with labels.

    A lapse results from inactivity, so no micro-batch would detect it. ``status`` and ``lapsed``
    are therefore derived at read time, as of the given date (today by default).
    """
    status_table = open_table(arrivals.spark, store_dir, "sip_status")

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        sips_df = investors.filter_identified_sips(cleaning.clean_transactions(raw_df))
        status_table.append(investors.sip_activity(sips_df), batch_id)

    arrivals.run(process_batch, store_dir, "sip_status", interval, [status_table])
    return status_table.read().withColumns(
        {"status": rules.status(), "lapsed": rules.lapsed(as_of or dt.date.today())}
    )
