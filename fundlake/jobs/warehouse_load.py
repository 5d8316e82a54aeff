"""Jobs that rebuild the star schema from the raw inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fundlake.jobs.ingestion import processed_name
from fundlake.jobs.inputs import Inputs
from fundlake.operators import cleaning, constraints, dimensions
from fundlake.runtime import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    with_small_splits,
)
from fundlake.sources import files
from fundlake.sources.batch_folders import BatchTable
from fundlake.sources.results import ResultFolder
from fundlake.sources.schemas import (
    AUM_BY_FUND_HOUSE,
    FUND_MASTER,
    INVESTOR_TRANSACTIONS,
    NAV_HISTORY,
    SCHEME_PERFORMANCE,
)
from fundlake.sources.warehouse import (
    PROVENANCE_COLUMNS,
    TABLES,
    Warehouse,
    build_final_daily_prices,
)

log = logging.getLogger(__name__)


def build_date_dimension(inputs: Inputs) -> DataFrame:
    """Build the date dimension directly from the raw inputs."""
    return dimensions.build_dim_date(
        cleaning.valid_prices(inputs.read(NAV_HISTORY)),
        inputs.transactions(),
        inputs.read(AUM_BY_FUND_HOUSE),
    )


# Raw source datasets for each table.
_TABLE_SOURCES = {
    "dim_fund": [FUND_MASTER],
    "dim_date": [NAV_HISTORY, INVESTOR_TRANSACTIONS, AUM_BY_FUND_HOUSE],
    "fact_nav": [NAV_HISTORY],
    "fact_transactions": [INVESTOR_TRANSACTIONS],
    "fact_performance": [SCHEME_PERFORMANCE],
    "fact_aum": [AUM_BY_FUND_HOUSE, FUND_MASTER],
}
# Builders for the tables that depend only on raw datasets.
_TABLE_BUILDERS = {
    "fact_nav": lambda inputs: build_final_daily_prices(inputs.prices()),
    "fact_transactions": Inputs.transactions,
    "dim_fund": Inputs.funds,
    "fact_performance": Inputs.performance,
    "fact_aum": Inputs.fund_aum,
}
_MEASURE_COLUMNS = {
    "fact_nav": "nav",
    "fact_transactions": "amount",
    "fact_performance": "expense_ratio",
    "fact_aum": "total_aum",
}
_CSV_EXPORTS = {
    processed_name(NAV_HISTORY): "fact_nav",
    processed_name(INVESTOR_TRANSACTIONS): "fact_transactions",
    processed_name(SCHEME_PERFORMANCE): "fact_performance",
}


def load_tables(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    tables: Sequence[str] = tuple(TABLES),
) -> Warehouse:
    """Build a warehouse with only the given tables, for analyses that do not need all of them."""
    inputs = _validate_inputs(spark, input_dir, tables)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.loading(tables) as staging_tables:
        _stage(inputs, staging_tables)
    return warehouse


def rebuild_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    prices_dir: str | None = None,
) -> DataFrame:
    """Rebuild and validate all six tables, register them as views and return a summary per table.

    Writes gzipped CSV copies of the cleaned inputs to ``processed`` and all constraint results to
    ``checks``, both under the warehouse directory. Fact rows that violate a constraint are kept
    and reported. Readers see the old tables until all dimensions and facts are published atomically.
    """
    inputs = _validate_inputs(spark, input_dir, TABLES, prices_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    checks_folder = ResultFolder(spark, files.join(warehouse_dir, "checks"))
    processed_folder = ResultFolder(
        spark, files.join(warehouse_dir, "processed"), compressed=True
    )
    with warehouse.loading(TABLES) as staging_tables:
        _stage(inputs, staging_tables)
        staged_dfs = {
            name: table.read().drop(*PROVENANCE_COLUMNS)
            for name, table in staging_tables.items()
        }
        audit, _ = run_concurrently(
            spark,
            lambda: checkpoint(
                constraints.audit_warehouse(staged_dfs, _MEASURE_COLUMNS)
            ),
            lambda: processed_folder.publish(
                {name: staged_dfs[table] for name, table in _CSV_EXPORTS.items()}
            ),
        )
        violations = checks_folder.save_table(
            "violations", audit.select("table_name", "rule", "violations")
        )
    warehouse.register_views()
    for violation in violations.filter("violations > 0").collect():
        log.warning("%s breaks the rule %s in %d rows", *violation)
    return audit.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        expr("sum(if(rule = 'fund_exists', violations, 0)) AS unknown_fund_rows"),
        F.max("measure_total").alias("measure_total"),
    )


def _validate_inputs(
    spark: SparkSession,
    input_dir: str,
    tables: Sequence[str],
    prices_dir: str | None = None,
) -> Inputs:
    """Check that all required inputs exist before loading starts, and return a reader for them."""
    required_datasets = {
        dataset.name: dataset for table in tables for dataset in _TABLE_SOURCES[table]
    }
    paths = Inputs(spark, input_dir, prices_dir).require(*required_datasets.values())
    return Inputs(with_small_splits(spark, paths), input_dir, prices_dir)


def _stage(inputs: Inputs, staging_tables: dict[str, BatchTable]) -> None:
    """Populate the staging tables, reading dates from staged facts to parse large inputs only once."""
    names = [name for name in _TABLE_BUILDERS if name in staging_tables]
    map_concurrently(
        inputs.spark,
        lambda name: staging_tables[name].create(_TABLE_BUILDERS[name](inputs)),
        names,
    )
    if "dim_date" in staging_tables:
        facts = (
            (
                staging_tables[name].read()
                if name in staging_tables
                else _TABLE_BUILDERS[name](inputs)
            )
            for name in ("fact_nav", "fact_transactions")
        )
        staging_tables["dim_date"].create(
            dimensions.build_dim_date(*facts, inputs.read(AUM_BY_FUND_HOUSE))
        )
