"""Ingestion and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.jobs import ingestion, inspection
from fundlake.operators import constraints, quality
from fundlake.operators.frames import union_with_labels
from fundlake.runtime import scratch_dir
from fundlake.sources.raw import RawDatasetReader
from fundlake.sources.schemas import (
    FUND_MASTER,
    INVESTOR_TRANSACTIONS,
    NAV_HISTORY,
    PORTFOLIO_HOLDINGS,
    SCHEME_PERFORMANCE,
)

_MAIN_INPUTS = (FUND_MASTER, NAV_HISTORY, INVESTOR_TRANSACTIONS, SCHEME_PERFORMANCE)
_LARGE_INPUTS = (NAV_HISTORY, INVESTOR_TRANSACTIONS, PORTFOLIO_HOLDINGS)


def raw_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inputs as CSV, load them into typed tables and profile every column."""
    landing_dir = _stage_raw_files(spark, data_dir, compressed=True)
    return ingestion.ingest(spark, landing_dir, scratch_dir(spark, "typed"))


def raw_file_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inputs as CSV and report each one's size, shape, types and first records."""
    return inspection.inspect_folder(spark, _stage_raw_files(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows and the columns with most missing values in the four main inputs."""
    reader = RawDatasetReader(spark, data_dir)
    return union_with_labels(
        {d.name: quality.profile_missing_values(reader.read(d)) for d in _MAIN_INPUTS}
    )


def master_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fund master in one row, including whether every fund has a price history."""
    reader = RawDatasetReader(spark, data_dir)
    return quality.validate_master(reader.read(FUND_MASTER), reader.read(NAV_HISTORY))


def raw_file_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated copies of the market datasets and count the rows removed."""
    return ingestion.deduplicate(spark, data_dir, scratch_dir(spark, "deduplicated"))


def processed_files_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned prices, transactions and performance as CSV, with control totals."""
    return ingestion.export_processed(spark, data_dir, scratch_dir(spark, "processed"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that would violate each warehouse constraint."""
    return constraints.count_raw_violations(
        *map(RawDatasetReader(spark, data_dir).read, _MAIN_INPUTS)
    )


def rejected_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows rejected by cleaning, and count accepted rows and rejections by reason."""
    return ingestion.audit_rejections(spark, data_dir, scratch_dir(spark, "rejected"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the large inputs."""
    reader = RawDatasetReader(spark, data_dir)
    return union_with_labels(
        {d.name: quality.estimate_cardinality(reader.scan(d)) for d in _LARGE_INPUTS}
    )


def _stage_raw_files(
    spark: SparkSession, data_dir: str, compressed: bool = False
) -> str:
    landing_dir = scratch_dir(spark, "landing")
    ingestion.land_as_csv(spark, data_dir, landing_dir, compressed)
    return landing_dir
