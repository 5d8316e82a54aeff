"""Compaction of the tables written by streaming and batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.runtime import map_concurrently, tune_session
from fundlake.sources import files
from fundlake.sources.batch_folders import BatchTable
from fundlake.sources.warehouse import Warehouse
from fundlake.streaming.stores import LAYOUTS, open_table


def compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compact each table of a store or warehouse into one snapshot, and list superseded folders.

    Safe to run concurrently with readers and streams. Nothing is deleted: remove a listed
    ``folder`` only after all queries that started before this job have finished.
    """
    warehouse = Warehouse(tune_session(spark), store_dir)
    tables = [open_table(spark, store_dir, name) for name in LAYOUTS]
    superseded = []
    if warehouse.exists():
        tables += map(warehouse.storage, warehouse.table_names())
        superseded += warehouse.superseded()
    map_concurrently(spark, BatchTable.compact, tables)
    superseded += [folder for table in tables for folder in table.superseded()]
    sizes = [(folder, files.size_in_bytes(spark, folder)) for folder in superseded]
    return spark.createDataFrame(sizes, "folder string, size_bytes bigint")
