"""Incremental table updates from raw prices, including late-arriving and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fundlake.operators import cleaning, panel, risk
from fundlake.operators.frames import (
    in_bounded_tasks,
    split_by_line_number,
    join_lookup,
)
from fundlake.runtime import checkpoint, checkpoint_counting
from fundlake.sources.batch_folders import BatchTable
from fundlake.sources.schemas import FILE_AND_LINE_TYPE
from fundlake.sources.warehouse import Warehouse
from fundlake.streaming.runner import FileSource
from fundlake.streaming.stores import open_table

_DAY_KEY = ["amfi_code", "date"]
# Sentinel for batch-loaded prices, which have no ``line_no``. Sorts before all streamed prices.
_BATCH_LOAD_LINE_NO = f"named_struct('file', '', 'line', {-(2**63)}L)"


def read_daily_prices(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(amfi_code, date, nav, price_date)``: the filled calendar that the merges maintain."""
    return (
        open_table(spark, store_dir, "daily_prices").read().drop("line_no", "version")
    )


def merge_daily_prices(raw_df: DataFrame, store_dir: str) -> None:
    """Upsert raw prices into the forward-filled table, with the same result as a full rebuild.

    Only the dates covered by a new or updated price, and the gap before it, are written. The
    merge is idempotent and independent of batch order.
    """
    table = open_table(raw_df.sparkSession, store_dir, "daily_prices")
    table.append(_compute_changed_rows(raw_df, table))


def stream_daily_prices(
    arrivals: FileSource, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Merge each micro-batch of raw prices and return the stored forward-filled daily prices."""
    arrivals.run(
        lambda raw_df, _: merge_daily_prices(raw_df, store_dir),
        store_dir,
        "daily_prices",
        interval,
    )
    return read_daily_prices(arrivals.spark, store_dir)


def load_prices(arrivals: FileSource, warehouse_dir: str) -> None:
    """Merge a stream of raw prices into ``fact_nav`` and add new dates to ``dim_date``.

    Prices from the initial load take precedence. Funds with a fetched history are skipped.
    """
    warehouse = Warehouse(arrivals.spark, warehouse_dir)
    warehouse.require("fact_nav")

    def process_batch(raw_df: DataFrame, _: int) -> None:
        table = warehouse.storage("fact_nav")
        unfetched_df = join_lookup(
            raw_df, warehouse.fetched_funds(), "amfi_code", "anti"
        )
        changed_df = checkpoint(_compute_changed_rows(unfetched_df, table))
        warehouse.add_days(changed_df.selectExpr("date AS date_id"))
        table.append(changed_df)

    arrivals.run(process_batch, warehouse_dir, "fact_nav")


def backfill_daily_prices(
    nav_history: DataFrame, store_dir: str, num_batches: int = 3
) -> DataFrame:
    """Merge a full price file in sequential batches, so completed batches survive a failure."""
    for batch_df in split_by_line_number(nav_history, num_batches):
        merge_daily_prices(batch_df, store_dir)
    return read_daily_prices(nav_history.sparkSession, store_dir)


def monitor_drawdowns(
    arrivals: FileSource, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Update and return the ``drawdowns`` table: each fund's latest price, peak and drawdowns.

    A late price can change any earlier peak, so a running aggregate is not enough. Prices are
    stored and aggregated by fund and year. Each batch rereads only the affected year partitions,
    and writes only its own prices and the aggregates of the affected funds.
    """
    price_table, yearly_table, status_table = (
        open_table(arrivals.spark, store_dir, name)
        for name in ("published_prices", "yearly_drawdowns", "drawdowns")
    )

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(
            _with_source_position(cleaning.deduplicate_prices(raw_df))
        )
        price_table.append(incoming_df, batch_id)
        funds_df = incoming_df.select("amfi_code").distinct()
        affected_df = join_lookup(
            price_table.read(price_table.years_of(incoming_df)),
            funds_df,
            "amfi_code",
            "semi",
        )
        yearly_table.append(risk.yearly_drawdowns(affected_df), batch_id)
        status_table.append(
            risk.drawdown_status(yearly_table.read().join(funds_df, "amfi_code")),
            batch_id,
        )

    arrivals.run(
        process_batch,
        store_dir,
        "drawdowns",
        interval,
        [price_table, yearly_table, status_table],
    )
    return status_table.read()


def _with_source_position(prices_df: DataFrame) -> DataFrame:
    """Convert ``line_no`` to a ``(file, line)`` struct if it is not one already."""
    if isinstance(prices_df.schema["line_no"].dataType, StructType):
        return prices_df
    return prices_df.withColumn(
        "line_no", struct(lit(""), "line_no").cast(FILE_AND_LINE_TYPE)
    )


def _compute_changed_rows(raw_df: DataFrame, table: BatchTable) -> DataFrame:
    """Return the rows to upsert into a forward-filled table for a batch of raw prices.

    Duplicates within the batch and against stored rows are resolved in the same shuffle.
    """
    valid_df, count = checkpoint_counting(
        _with_source_position(cleaning.valid_prices(raw_df))
    )
    incoming_df = cleaning.deduplicate_skewed_funds(valid_df, valid_df)
    prices_df = _deduplicate_with_stored_prices(
        incoming_df, count, _read_relevant_stored_days(incoming_df, table)
    )
    next_is_new = lead("is_new", default=False).over(panel.date_window())
    changed_df = (
        panel.with_fill_end_date(prices_df)
        .withColumn("changed", col("is_new") | next_is_new)
        .filter("changed")
    )
    return panel.explode_date_ranges(changed_df).withColumn(
        "version", lit(None).cast("string")
    )


def _read_relevant_stored_days(incoming_df: DataFrame, table: BatchTable) -> DataFrame:
    """Read rows from the earliest incoming year onward, plus older rows for funds with none there.

    Each stored row identifies the price it was filled from, so recent partitions suffice for most
    funds. Only new and dormant funds require a scan of older years, pruned by fund code.
    """
    stored_years = table.years()
    first_year = min(table.years_of(incoming_df), default=0) if stored_years else 0
    recent_df = table.read([year for year in stored_years if year >= first_year])
    older_years = [year for year in stored_years if year < first_year]
    if not older_years:
        return recent_df
    missing_funds_df = checkpoint(
        incoming_df.select("amfi_code")
        .distinct()
        .subtract(recent_df.select("amfi_code").distinct())
    )
    min_code, max_code = missing_funds_df.agg(
        F.min("amfi_code"), F.max("amfi_code")
    ).first()
    if min_code is None:
        return recent_df
    older_df = table.read(older_years).filter(
        col("amfi_code").between(min_code, max_code)
    )
    return recent_df.unionByName(
        join_lookup(older_df, missing_funds_df, "amfi_code", "semi")
    )


def _deduplicate_with_stored_prices(
    incoming_df: DataFrame, count: int, stored_df: DataFrame
) -> DataFrame:
    """Deduplicate incoming and relevant stored prices by fund and date, keeping the lowest line.

    ``count`` is the incoming row count. Only the last stored price before a fund's first incoming
    date is needed, so earlier ones are aggregated away before the shuffle.
    """
    start_dates_df = incoming_df.groupBy("amfi_code").agg(
        F.min("date").alias("first_arrived")
    )
    line_no = coalesce("line_no", expr(_BATCH_LOAD_LINE_NO))
    daily_df = join_lookup(
        stored_df.withColumn("line_no", line_no), start_dates_df, "amfi_code", "inner"
    )
    prior_df = (
        daily_df.filter("date < first_arrived")
        .groupBy("amfi_code")
        .agg(
            *(
                max_by(name, "date").alias(name)
                for name in ("price_date", "nav", "line_no")
            )
        )
    )
    later_df = daily_df.filter("date >= first_arrived AND date = price_date").select(
        *prior_df.columns
    )
    existing_df = prior_df.unionByName(later_df).withColumnRenamed("price_date", "date")
    stored_line_no = F.min(when(~col("is_new"), col("line_no")))
    candidates_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    return (
        # Skew is already handled, so one shuffle by fund covers deduplication and forward fill.
        in_bounded_tasks(candidates_df, count + later_df.count(), "amfi_code")
        .groupBy(*_DAY_KEY)
        .agg(
            min_by("nav", "line_no").alias("nav"),
            F.min("line_no").alias("line_no"),
            (~stored_line_no.eqNullSafe(F.min("line_no"))).alias("is_new"),
        )
    )
