"""Jobs that ingest raw CSV datasets and export cleaned, repaired or deduplicated copies."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from fundlake.errors import MissingInputError, OutputPathConflictError
from fundlake.jobs.controls import row_count
from fundlake.jobs.inputs import Inputs
from fundlake.operators import cleaning, price_repair, quality
from fundlake.operators.frames import union_with_labels
from fundlake.runtime import map_concurrently
from fundlake.sources import files, schemas
from fundlake.sources.csv_files import write_csv
from fundlake.sources.raw import RawDatasetReader
from fundlake.sources.results import ResultFolder
from fundlake.sources.schemas import Dataset

log = logging.getLogger(__name__)

# Datasets where exact duplicate rows are delivery errors. Identical transactions are real payments.
DEDUPLICATED_DATASETS = (
    schemas.FUND_MASTER,
    schemas.NAV_HISTORY,
    schemas.AUM_BY_FUND_HOUSE,
    schemas.MONTHLY_SIP_INFLOWS,
    schemas.CATEGORY_INFLOWS,
    schemas.INDUSTRY_FOLIO_COUNT,
)


def processed_name(dataset: Dataset) -> str:
    """Return the output name for a dataset's processed copy."""
    return f"{dataset.name}_clean"


def land_as_csv(
    spark: SparkSession, input_dir: str, landing_dir: str, compressed: bool = False
) -> None:
    """Copy the raw datasets unchanged to the landing directory as numbered CSVs with headers."""
    reader = RawDatasetReader(spark, input_dir)

    def land_dataset(dataset: Dataset) -> None:
        path = files.join(landing_dir, dataset.csv_name)
        write_csv(reader.scan(dataset), path, compressed=compressed)

    map_concurrently(spark, land_dataset, _find_available_datasets(reader))


def ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write one typed Parquet table per raw dataset and return a profile of every column."""
    reader = RawDatasetReader(spark, input_dir)
    results = ResultFolder(spark, output_dir)

    def ingest_dataset(dataset: Dataset) -> DataFrame:
        return quality.profile_columns(
            results.save_table(dataset.name, reader.read_typed(dataset))
        )

    return _run_per_dataset(spark, _find_available_datasets(reader), ingest_dataset)


def deduplicate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    datasets: Sequence[Dataset] = DEDUPLICATED_DATASETS,
) -> DataFrame:
    """Write deduplicated CSV copies, skipping missing datasets, and return the row counts."""
    reader = RawDatasetReader(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    available = [dataset for dataset in datasets if reader.find(dataset)]
    if not available:
        raise MissingInputError(
            f"None of the datasets to de-duplicate is in {input_dir}"
        )
    for dataset in datasets:
        if dataset not in available:
            log.info("Skipping %s, which is not in %s", dataset.name, input_dir)

    def deduplicate_dataset(dataset: Dataset) -> DataFrame:
        raw_df = reader.scan(dataset)
        name = processed_name(dataset)
        output_df = results.save_csv(name, cleaning.drop_duplicate_rows(raw_df))
        return output_df.agg(count("*").alias("rows_out")).select(
            lit(name).alias("output_name"),
            row_count(raw_df).alias("rows_in"),
            "rows_out",
        )

    counts = _run_per_dataset(spark, available, deduplicate_dataset)
    return counts.withColumn("rows_removed", col("rows_in") - col("rows_out"))


def export_processed(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Export cleaned prices, transactions and performance as gzipped CSV and return their totals."""
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir, compressed=True)
    datasets = (
        schemas.NAV_HISTORY,
        schemas.INVESTOR_TRANSACTIONS,
        schemas.SCHEME_PERFORMANCE,
    )
    inputs.require(*datasets)
    export_specs = {
        schemas.NAV_HISTORY.name: (inputs.daily_prices, "nav"),
        schemas.INVESTOR_TRANSACTIONS.name: (inputs.transactions, "amount"),
        schemas.SCHEME_PERFORMANCE.name: (inputs.performance, "expense_ratio"),
    }

    def export_dataset(dataset: Dataset) -> DataFrame:
        read_cleaned, measure = export_specs[dataset.name]
        output_df = results.save_csv(processed_name(dataset), read_cleaned())
        return output_df.agg(
            count("*").alias("rows_out"),
            count_distinct("amfi_code").alias("fund_count"),
            F.sum(measure).alias("measure_total"),
        ).select(
            lit(processed_name(dataset)).alias("output_name"),
            row_count(inputs.scan(dataset)).alias("rows_in"),
            "*",
        )

    return _run_per_dataset(spark, datasets, export_dataset).drop("dataset")


def publish_repaired_prices(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write and return ``price_repairs``, and write adjusted prices in the raw ``nav_history`` schema.

    Downstream jobs can use the adjusted prices by setting their ``prices_dir`` to ``output_dir``.
    """
    if files.qualify_path(spark, output_dir) == files.qualify_path(spark, input_dir):
        raise OutputPathConflictError(
            f"{output_dir} holds the raw prices, which are left as they are"
        )
    results = ResultFolder(spark, output_dir)
    repaired_prices = price_repair.repair_prices(Inputs(spark, input_dir).prices())
    repairs = results.save_table("price_repairs", repaired_prices)
    history = repairs.selectExpr(
        "amfi_code", "string(date) AS date", "string(adjusted_nav) AS nav"
    )
    results.save_table(f"{schemas.NAV_HISTORY.name}.parquet", history)
    return repairs


def audit_rejections(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the rows rejected during cleaning, with reasons, and count all raw rows by outcome."""
    reader = RawDatasetReader(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    datasets = (
        schemas.NAV_HISTORY,
        schemas.INVESTOR_TRANSACTIONS,
        schemas.SCHEME_PERFORMANCE,
    )
    reader.require(*datasets)
    rejection_filters = {
        schemas.NAV_HISTORY.name: cleaning.rejected_prices,
        schemas.INVESTOR_TRANSACTIONS.name: cleaning.rejected_transactions,
        schemas.SCHEME_PERFORMANCE.name: cleaning.rejected_performance,
    }

    def audit_dataset(dataset: Dataset) -> DataFrame:
        rejected_df = rejection_filters[dataset.name](reader.read(dataset))
        output_df = results.save_table(f"{dataset.name}_rejected", rejected_df)
        counts_by_reason = output_df.groupBy(col("reason").alias("outcome")).agg(
            count("*").alias("row_count")
        )
        valid_count = reader.scan(dataset).count() - output_df.count()
        return counts_by_reason.union(
            spark.range(1).select(lit("kept"), lit(valid_count))
        )

    return _run_per_dataset(spark, datasets, audit_dataset).filter("row_count > 0")


def _find_available_datasets(reader: RawDatasetReader) -> list[Dataset]:
    """Return the available CSV datasets, raising an error if a required one is missing."""
    expected = [
        dataset
        for dataset in schemas.CSV_DATASETS
        if dataset not in schemas.OPTIONAL_DATASETS or reader.find(dataset)
    ]
    reader.require(*expected)
    return expected


def _run_per_dataset(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    step: Callable[[Dataset], DataFrame],
) -> DataFrame:
    """Run ``step`` on the datasets concurrently and union the reports, labelled by ``dataset``."""
    reports = map_concurrently(spark, step, datasets)
    return union_with_labels(
        {dataset.name: report for dataset, report in zip(datasets, reports)}
    )
