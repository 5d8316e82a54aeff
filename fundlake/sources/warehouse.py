"""Star schema warehouse with two dimension tables and four fact tables, queryable by name.

    warehouse/load=3/_SUCCESS
    warehouse/load=3/fact_nav/snapshot=0/year=2025/    initial snapshot
    warehouse/load=3/fact_nav/batch=0/year=2026/       incremental batch

Each load is a new directory of plain Parquet tables, committed by its own ``_SUCCESS`` marker.
Readers keep using the previous load while a new one is in progress, or if it fails.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundlake.errors import WarehouseNotReadyError
from fundlake.operators.dimensions import with_date_attributes
from fundlake.operators.frames import first_existing_column
from fundlake.operators.panel import explode_date_ranges, with_fill_end_date
from fundlake.operators.updates import upsert_daily_rows, replace_groups
from fundlake.runtime import checkpoint_counting
from fundlake.sources import files
from fundlake.sources.batch_folders import BatchTable, TableLayout
from fundlake.sources.schemas import FILE_AND_LINE_TYPE


def _merge_price_batches(earlier: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert file prices by fund and date, then replace all rows of funds with fetched history."""
    upserted_df = upsert_daily_rows(
        earlier, batches.filter("version IS NULL"), "amfi_code"
    )
    return replace_groups(
        upserted_df, batches.filter("version IS NOT NULL"), "amfi_code"
    )


# Provenance is stored with each daily price so that late and duplicate prices can be merged:
# the date the price was published for; its source file and line, if it arrived after the load;
# and its history version, if it was fetched.
PROVENANCE_COLUMNS = ("price_date", "line_no", "version")
DAILY_PRICES_LAYOUT = TableLayout(
    "amfi_code bigint, date date, nav double, "
    f"price_date date, line_no {FILE_AND_LINE_TYPE}, version string",
    _merge_price_batches,
    dated_by="date",
    sorted_by=("amfi_code", "date"),
)

DIMENSIONS = {
    "dim_fund": TableLayout(
        "amfi_code bigint, fund_name string, fund_house string, category string, risk_level string"
    ),
    "dim_date": TableLayout(
        "date_id date, day int, month int, year int, quarter int, is_weekend int"
    ),
}
FACTS = {
    "fact_nav": DAILY_PRICES_LAYOUT,
    "fact_transactions": TableLayout(
        "investor_id string, transaction_date date, amfi_code bigint, transaction_type string, "
        "amount double, state string, kyc_status string",
        dated_by="transaction_date",
    ),
    "fact_performance": TableLayout(
        "amfi_code bigint, return_1y double, return_3y double, return_5y double, "
        "expense_ratio double, is_anomaly int"
    ),
    "fact_aum": TableLayout("amfi_code bigint, date date, total_aum double"),
}
TABLES = DIMENSIONS | FACTS

# Temp views are session-scoped, and threads sharing a session may use different warehouses.
_VIEWS_LOCK = threading.RLock()


def build_final_daily_prices(prices_df: DataFrame) -> DataFrame:
    """Forward-fill prices into ``DAILY_PRICES_LAYOUT`` rows that outrank incoming duplicates.

    Prices from a fetched history keep their ``version``.
    """
    df = explode_date_ranges(with_fill_end_date(prices_df))
    null_line = lit(None).cast(FILE_AND_LINE_TYPE)
    return df.withColumns(
        {"line_no": null_line, "version": first_existing_column(df, "version")}
    )


@dataclass(frozen=True)
class Warehouse:
    """A directory of versioned loads. Reads use the latest completed load."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any load has completed."""
        return bool(self._finished_loads())

    def table_names(self) -> list[str]:
        """List the tables in the current load. Raise if no load has completed."""
        load_path = files.escape_glob(self._folder(self._current_load()))
        loaded_tables = files.glob_names(self.spark, load_path, "*")
        return [name for name in TABLES if name in loaded_tables]

    def require(self, *names: str) -> None:
        """Raise ``WarehouseNotReadyError`` unless the current load has all the named tables."""
        loaded_tables = self.table_names()
        if missing := [name for name in names if name not in loaded_tables]:
            raise WarehouseNotReadyError(
                f"The warehouse at {self.path} lacks {', '.join(missing)}"
            )

    def table(self, name: str, since: dt.date | None = None) -> DataFrame:
        """Read a table. ``since`` filters prices or transactions and prunes year partitions."""
        self.require(name)
        table = self.storage(name)
        if since is None:
            return table.read().drop(*PROVENANCE_COLUMNS)
        df = table.read([year for year in table.years() if year >= since.year])
        return df.filter(col(table.layout.dated_by) >= since).drop(*PROVENANCE_COLUMNS)

    def latest_price_date(self) -> dt.date | None:
        """Return the latest date in ``fact_nav`` without scanning earlier year partitions."""
        self.require("fact_nav")
        nav_table = self.storage("fact_nav")
        for year in reversed(nav_table.years()):
            if latest_date := nav_table.read([year]).agg(F.max("date")).first()[0]:
                return latest_date
        return None

    def register_views(self) -> None:
        """Register each table as a temp view with the same name."""
        with _VIEWS_LOCK:
            for name in self.table_names():
                self.table(name).createOrReplaceTempView(name)

    def sql(
        self, statement: str, parameters: dict[str, Any] | list | None = None
    ) -> DataFrame:
        """Run SQL over the tables, binding ``:name`` or ``?`` parameters as values."""
        with _VIEWS_LOCK:
            self.register_views()
            return self.spark.sql(statement, args=parameters)

    def columns(self, name: str) -> list[tuple[str, str]]:
        """Return a table's column names and types without reading its rows."""
        self.require(name)
        return self.storage(name).read_newest().drop(*PROVENANCE_COLUMNS).dtypes

    def storage(self, name: str) -> BatchTable:
        """Return the underlying ``BatchTable``, for external tools and incremental jobs."""
        return self._storage(self._current_load(), name)

    def fetched_funds(self) -> DataFrame:
        """Return the ``amfi_code`` and ``version`` of each fund loaded from a fetched history."""
        fetched_df = self.storage("fact_nav").read().filter("version IS NOT NULL")
        return fetched_df.select("amfi_code", "version").distinct()

    def add_days(self, dates_df: DataFrame) -> None:
        """Insert missing ``date_id`` values into ``dim_date``, if that table exists."""
        if "dim_date" in self.table_names():
            dim_date = self.storage("dim_date")
            new_dates_df, count = checkpoint_counting(
                dates_df.distinct().subtract(dim_date.read().select("date_id"))
            )
            if count:
                dim_date.append(with_date_attributes(new_dates_df))

    def create_empty(self, *names: str) -> None:
        """Initialize the warehouse with empty tables for a stream to populate."""
        with self.loading(names) as tables:
            for table in tables.values():
                files.make_folder(self.spark, table.path)

    @contextmanager
    def loading(self, names: Iterable[str]) -> Iterator[dict[str, BatchTable]]:
        """Start a new load, yield its tables for writing, and commit it if the block succeeds."""
        load_id = max(self._started_loads(), default=-1) + 1
        files.make_folder(self.spark, self._folder(load_id))
        yield {name: self._storage(load_id, name) for name in names}
        files.mark_complete(self.spark, self._folder(load_id))

    def superseded(self) -> list[str]:
        """Return the paths of earlier loads, complete or not, which no new reader will open."""
        current_id = self._current_load()
        return [
            self._folder(load_id)
            for load_id in self._started_loads()
            if load_id < current_id
        ]

    @property
    def _literal(self) -> str:
        return files.escape_glob(str(self.path))

    def _started_loads(self) -> list[int]:
        return _parse_load_numbers(
            files.glob_names(self.spark, self._literal, "load=*")
        )

    def _finished_loads(self) -> list[int]:
        return _parse_load_numbers(
            files.list_complete_folders(self.spark, self._literal, "load=*")
        )

    def _current_load(self) -> int:
        if completed_ids := self._finished_loads():
            return completed_ids[-1]
        raise WarehouseNotReadyError(f"No finished warehouse at {self.path}")

    def _folder(self, load_id: int) -> str:
        return files.join(self.path, f"load={load_id}")

    def _storage(self, load_id: int, name: str) -> BatchTable:
        return BatchTable(
            self.spark, files.join(self._folder(load_id), name), TABLES[name]
        )


def _parse_load_numbers(names: Iterable[str]) -> list[int]:
    return sorted(int(name.removeprefix("load=")) for name in names)
