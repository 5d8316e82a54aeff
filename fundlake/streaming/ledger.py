"""Ingestion of scheduled CSV drops, with a per-file audit ledger.

Files land as ``DATASET/ANY/FOLDERS/NAME.csv``. All records are stored as received, valid or not,
so that any value can be traced back to its source file and position.
"""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    lit,
    map_values,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from fundlake.functions.parsing import parse_whole_number
from fundlake.operators import cleaning
from fundlake.operators.frames import (
    column,
    first_existing_column,
    union_with_labels,
    union_all,
)
from fundlake.runtime import map_concurrently
from fundlake.sources import files
from fundlake.sources.csv_files import ORIGIN_COLUMN, group_files
from fundlake.sources.schemas import (
    CSV_DATASETS,
    INVESTOR_TRANSACTIONS,
    NAV_HISTORY,
    Dataset,
)
from fundlake.streaming.runner import FileSource, is_csv
from fundlake.streaming.stores import get_records_table_name, open_table

log = logging.getLogger(__name__)

_DATASETS = {dataset.name: dataset for dataset in CSV_DATASETS}
# Rules applied on top of the fund code check. The validated numeric column is also the one summed.
_VALIDATION_RULES = {
    NAV_HISTORY.name: cleaning.PRICE_RULES,
    INVESTOR_TRANSACTIONS.name: cleaning.TRANSACTION_RULES,
}


def take_in_drops(
    spark: SparkSession, landing_dir: str, store_dir: str, interval: str | None = None
) -> DataFrame:
    """Ingest new CSV files and return the ledger of all files ingested so far.

    ``DATASET_records`` stores the declared columns as strings, plus ``other_values`` (a map of
    extra columns), ``delivery`` (the batch ID), ``file`` and ``place`` (increasing with row order
    in the file). ``drop_ledger`` gets one row per file with records, computed from the stored
    data. Non-CSV files and files outside a dataset directory are skipped with a warning.
    """
    root = files.make_folder(spark, landing_dir)
    ledger = open_table(spark, store_dir, "drop_ledger")
    tables = {
        name: open_table(spark, store_dir, get_records_table_name(name))
        for name in _DATASETS
    }

    def process_batch(dataset_paths: dict[str, list[str]], batch_id: int) -> None:
        def ingest(name: str) -> DataFrame:
            dataset, table = _DATASETS[name], tables[name]
            if groups := group_files(spark, dataset_paths[name]):
                df = union_all(
                    _to_storage_schema(group.scan(), dataset) for group in groups
                )
                table.append(
                    df.withColumn("delivery", lit(batch_id).cast("bigint")), batch_id
                )
            return _build_ledger_entries(
                table.read_newest().filter(col("delivery") == batch_id), dataset
            )

        if entries := dict(
            zip(dataset_paths, map_concurrently(spark, ingest, dataset_paths))
        ):
            ledger.append(_with_drop_folder(union_with_labels(entries), root), batch_id)

    source = FileSource(
        spark, landing_dir, lambda paths: _group_paths_by_dataset(paths, root)
    )
    source.run(
        process_batch, store_dir, "drop_ledger", interval, [ledger, *tables.values()]
    )
    return ledger.read()


def _group_paths_by_dataset(paths: list[str], root: str) -> dict[str, list[str]]:
    dataset_paths = defaultdict(list)
    for path in paths:
        name = path.removeprefix(f"{root}/").partition("/")[0]
        if name in _DATASETS and is_csv(path):
            dataset_paths[name].append(files.escape_glob(path))
        else:
            log.warning(
                "Skipping %s, which is not CSV in the folder of a dataset", path
            )
    return dataset_paths


def _to_storage_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    extra_cols = [
        name for name in df.columns if name not in (*dataset.columns, ORIGIN_COLUMN)
    ]
    extra_map = create_map(
        *(expr for name in extra_cols for expr in (lit(name), column(name)))
    )
    return df.select(
        col(ORIGIN_COLUMN)["file"].alias("file"),
        col(ORIGIN_COLUMN)["line"].alias("place"),
        *(first_existing_column(df, name).alias(name) for name in dataset.columns),
        extra_map.cast("map<string, string>").alias("other_values"),
    )


def _build_ledger_entries(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute ledger metrics per ``file``, pre-aggregating by fund to count distinct funds."""
    is_multiline = concat_ws("", *dataset.columns, map_values("other_values")).contains(
        "\n"
    )
    amfi_code = parse_whole_number(first_existing_column(records_df, "amfi_code"))
    df = records_df.withColumns({"multi_line": is_multiline, "amfi_code": amfi_code})
    if rules := _VALIDATION_RULES.get(dataset.name):
        df = cleaning.screen(df, rules)
        is_valid = col("reason").isNull()
    else:
        df = df.withColumn("parsed_number", lit(None).cast("double"))
        is_valid = col("amfi_code").isNotNull() | ("amfi_code" not in dataset.columns)
    metrics = {
        "record_count": count("*"),
        "multiline_count": count_if("multi_line"),
        "valid_count": count_if(is_valid),
        "measure_total": F.sum(when(is_valid, col("parsed_number"))),
    }
    return (
        df.groupBy("file", "amfi_code")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("file")
        .agg(
            count("amfi_code").alias("fund_count"),
            *(F.sum(n).alias(n) for n in metrics),
        )
    )


def _with_drop_folder(entries_df: DataFrame, root: str) -> DataFrame:
    """Add ``drop_folder``, the file's URL-decoded directory relative to its dataset directory."""
    path = url_decode(replace("file", lit("+"), lit("%2B")))
    depth = len([segment for segment in root.split("/") if segment]) + 1
    relative_dir = regexp_extract(path, rf"\A(?:[^/]+/+){{{depth}}}(.*)/", 1)
    return entries_df.withColumn("drop_folder", relative_dir)
