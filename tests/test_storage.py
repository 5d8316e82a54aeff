"""Tests for batch tables and the warehouse: upserts, failure recovery and SQL access."""

import datetime as dt
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fundlake.errors import (
    MissingInputError,
    StaleCheckpointError,
    WarehouseNotReadyError,
)
from fundlake.jobs import warehouse_load
from fundlake.jobs.compaction import compact_store
from fundlake.operators import cleaning
from fundlake.operators.updates import replace_groups, replace_rows
from fundlake.sources import batch_folders
from fundlake.sources.batch_folders import BatchTable, TableLayout
from fundlake.sources.results import ResultFolder
from fundlake.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_written, run_named_sql, tuples

SCHEMA = "code bigint, day date, price double"
UPSERT_BY_DAY_LAYOUT = TableLayout(
    SCHEMA, partial(replace_rows, key=["code", "day"]), "day", ("code", "day")
)
REPLACE_BY_CODE_LAYOUT = TableLayout(
    SCHEMA, partial(replace_groups, group="code"), "day"
)
IN_2023, IN_2024, IN_2025 = (dt.date(year, 6, 1) for year in (2023, 2024, 2025))


def names(folders):
    return [Path(folder).name for folder in folders]


@pytest.fixture
def table(spark, frame, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), UPSERT_BY_DAY_LAYOUT)
    assert batch_table.read().isEmpty()
    batch_table.create(
        frame([(1, IN_2023, 1.0), (1, IN_2024, 1.0), (2, IN_2024, 2.0)], SCHEMA)
    )
    return batch_table


def test_append_upserts_by_key_without_rewriting_existing_rows(table, frame, tmp_path):
    with rows_written(tmp_path) as row_counts:
        table.append(frame([(1, IN_2024, 5.0), (3, IN_2025, 3.0)], SCHEMA))
        table.append(frame([(1, IN_2024, None)], SCHEMA))
        table.append(frame([], SCHEMA))
    assert tuples(table.read(), "code", "price") == [(1, 1), (1, None), (2, 2), (3, 3)]
    assert (sum(row_counts), table.years()) == (3, [2023, 2024, 2025])
    assert sorted(names(tmp_path.iterdir())) == [
        "batch=0",
        "batch=1",
        "batch=2",
        "snapshot=0",
    ]


def test_smaller_group_replaces_previous_rows_across_year_partitions(
    spark, table, frame
):
    table = BatchTable(spark, table.path, REPLACE_BY_CODE_LAYOUT)
    table.append(frame([(1, IN_2024, 7.0), (1, IN_2025, 9.0)], SCHEMA))
    assert tuples(table.read()) == [(1, IN_2024, 7), (1, IN_2025, 9), (2, IN_2024, 2)]
    table.append(frame([(1, IN_2023, 4.0)], SCHEMA))
    assert tuples(table.read([2024, 2025])) == [(2, IN_2024, 2)]


def test_batch_replay_is_idempotent_and_stale_checkpoint_raises(spark, frame, tmp_path):
    log_table = BatchTable(spark, str(tmp_path), TableLayout(SCHEMA))
    df = frame([(1,)], SCHEMA)
    for batch_id in (0, 0, 1, 2):
        log_table.append(df, batch_id)
    log_table.compact()
    log_table.append(df, 2)
    assert log_table.read().count() == 3
    with pytest.raises(StaleCheckpointError, match="holds batch 2"):
        log_table.append(df, 0)


def test_uncommitted_batch_is_ignored_and_not_overwritten(table, frame, tmp_path):
    initial_rows = tuples(table.read())
    table.append(frame([(1, IN_2023, 9.0)], SCHEMA), 0)
    (tmp_path / "batch=0" / "_SUCCESS").unlink()
    assert tuples(table.read()) == initial_rows
    table.append(frame([(3, IN_2024, 3.0)], SCHEMA), 0)
    table.append(frame([(3, IN_2024, 4.0)], SCHEMA), 1)
    assert tuples(table.read()) == [*initial_rows, (3, IN_2024, 4)]
    assert names(table.folders()) == ["snapshot=0", "batch=0.1", "batch=1"]
    assert names(table.superseded()) == ["batch=0"]


def test_compaction_is_visible_only_after_commit(table, frame, tmp_path):
    table.append(frame([(2, IN_2024, 5.0)], SCHEMA))
    initial_rows = tuples(table.read())
    table.compact()
    (tmp_path / "snapshot=1" / "_SUCCESS").unlink()
    assert (names(table.folders()), table.superseded()) == (
        ["snapshot=0", "batch=0"],
        [],
    )

    table.compact()
    for folder in table.superseded():
        shutil.rmtree(folder)
    (snapshot,) = table.folders()
    assert tuples(table.read()) == initial_rows
    assert sorted(pq.read_table(snapshot)["price"].to_pylist()) == [1, 1, 5]


def test_in_progress_snapshot_is_not_listed_as_superseded(table, frame, tmp_path):
    table.append(frame([(2, IN_2024, 5.0)], SCHEMA))
    table.compact()
    # Remove the _SUCCESS marker to simulate a streaming append during an unfinished compaction.
    marker = tmp_path / "snapshot=1" / "_SUCCESS"
    marker.unlink()
    table.append(frame([(2, IN_2024, 6.0)], SCHEMA))
    assert table.superseded() == []
    marker.touch()
    assert names(table.folders()) == ["snapshot=1", "batch=1"]
    assert names(table.superseded()) == ["batch=0", "snapshot=0"]


def test_glob_characters_in_table_path_are_treated_literally(spark, frame, tmp_path):
    stores = [
        BatchTable(spark, str(tmp_path / name), UPSERT_BY_DAY_LAYOUT)
        for name in ("eu1", "eu[1]", "eu*")
    ]
    for code, store in enumerate(stores):
        store.create(frame([(code, IN_2023, 1.0)], SCHEMA))
        store.append(frame([(code, IN_2024, 2.0)], SCHEMA), 0)
    for code, store in enumerate(stores):
        assert tuples(store.read(store.years())) == [
            (code, IN_2023, 1),
            (code, IN_2024, 2),
        ]


def test_glob_characters_in_warehouse_path_are_treated_literally(
    spark, market_dir, tmp_path
):
    for _ in range(2):
        loaded = warehouse_load.load_tables(
            spark, market_dir, f"{tmp_path}/{{eu}}", ["dim_fund"]
        )
    assert_same_rows(
        loaded.table("dim_fund"), run_named_sql("build_dim_fund", market_dir)
    )
    assert names(loaded.superseded()) == ["load=0"]
    results = ResultFolder(spark, f"{loaded.path}/checks")
    funds_df = loaded.table("dim_fund")
    assert tuples(results.save_table("table", funds_df)) == tuples(funds_df)
    assert results.save_csv("text", funds_df).count() == funds_df.count()


def test_append_auto_compacts_at_batch_threshold(table, frame, monkeypatch):
    monkeypatch.setattr(batch_folders, "BATCHES_PER_SNAPSHOT", 9)
    for price in range(11):
        table.append(frame([(2, IN_2024, float(price))], SCHEMA))
    assert names(table.folders()) == ["snapshot=9", "batch=9", "batch=10"]
    assert tuples(table.read(), "price") == [(1,), (1,), (10,)]


@pytest.fixture(scope="module")
def warehouse(spark, market_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    return warehouse_load.load_tables(
        spark, market_dir, warehouse_dir, ["dim_fund", "fact_nav"]
    )


def test_named_and_positional_sql_parameters_are_bound_as_literals(warehouse):
    query = "SELECT amfi_code FROM dim_fund WHERE fund_name = {}"
    assert tuples(warehouse.sql(query.format(":name"), {"name": "Old Timer"})) == [
        (25,)
    ]
    assert tuples(warehouse.sql(query.format("?"), ["Old Timer"])) == [(25,)]
    assert warehouse.sql(query.format("?"), ["x' OR '1' = '1"]).isEmpty()


def test_loaded_table_is_readable_as_plain_parquet(spark, warehouse, market_dir):
    prices_df = spark.read.parquet(f"{warehouse.path}/load=0/fact_nav")
    expected = run_named_sql("nav_daily_panel", market_dir).select(
        ["amfi_code", "date", "nav"]
    )
    assert_same_rows(
        prices_df.filter("year = year(date)").select(expected.column_names), expected
    )


def test_columns_returns_names_and_types(warehouse):
    expected = [("amfi_code", "bigint"), ("date", "date"), ("nav", "double")]
    assert warehouse.columns("fact_nav") == expected


def test_reading_recent_prices_prunes_earlier_year_partitions(warehouse, capsys):
    assert warehouse.latest_price_date() == dt.date(2026, 3, 31)
    warehouse.table("fact_nav", since=dt.date(2026, 3, 1)).explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    (partition_filters,) = [line for line in plan if "PartitionFilters" in line]
    assert "2026" in partition_filters and "2025" not in partition_filters


def test_missing_warehouse_or_table_raises(spark, warehouse, tmp_path):
    with pytest.raises(WarehouseNotReadyError, match="No finished warehouse"):
        Warehouse(spark, str(tmp_path)).table("dim_fund")
    with pytest.raises(WarehouseNotReadyError, match="lacks fact_aum"):
        warehouse.table("fact_aum")


def test_missing_input_leaves_warehouse_unchanged(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="nav_history"):
        warehouse_load.rebuild_warehouse(spark, str(tmp_path), warehouse.path)
    assert warehouse.table_names() == ["dim_fund", "fact_nav"]


def test_failed_rebuild_preserves_previous_load_and_rerun_adds_no_duplicates(
    spark, market_dir, tmp_path, tmp_path_factory, caplog
):
    previous_load = warehouse_load.load_tables(
        spark, market_dir, str(tmp_path), ["dim_fund"]
    )
    # Inject a corrupt file so the rebuild fails after writing most of the tables.
    corrupt_dir = shutil.copytree(
        market_dir, tmp_path_factory.mktemp("damaged") / "raw"
    )
    (corrupt_dir / "scheme_performance.parquet" / "part-001.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        warehouse_load.rebuild_warehouse(spark, str(corrupt_dir), str(tmp_path))
    assert previous_load.table_names() == ["dim_fund"]
    assert_same_rows(
        previous_load.table("dim_fund"), run_named_sql("build_dim_fund", market_dir)
    )

    summary_df = warehouse_load.rebuild_warehouse(spark, market_dir, str(tmp_path))
    assert_same_rows(summary_df, run_named_sql("warehouse_rebuild", market_dir))
    violations_df = spark.read.parquet(str(tmp_path / "checks" / "violations")).filter(
        "violations > 0"
    )
    assert {rule for _, rule, _ in tuples(violations_df)} == {"fund_exists"}
    assert "fact_nav breaks the rule fund_exists" in caplog.text
    assert len(list((tmp_path / "processed").glob("*_clean/_SUCCESS"))) == 3
    removable = compact_store(spark, str(tmp_path)).filter("size_bytes > 0").collect()
    assert names(row.folder for row in removable) == ["load=0", "load=1"]


def test_load_parses_each_large_input_once(spark, market_dir, tmp_path, monkeypatch):
    raw_dir = shutil.copytree(market_dir, tmp_path / "once")
    original_screen = cleaning.screen
    calls = []

    def screen_spy(df, rules):
        if any("/once/" in path for path in df.inputFiles()):
            calls.append(rules.date_column)
        return original_screen(df, rules)

    monkeypatch.setattr(cleaning, "screen", screen_spy)
    tables = ["dim_date", "fact_nav", "fact_transactions"]
    loaded = warehouse_load.load_tables(
        spark, str(raw_dir), str(tmp_path / "warehouse"), tables
    )
    assert sorted(calls) == ["date", "transaction_date"]
    assert_same_rows(
        loaded.table("dim_date"), run_named_sql("build_dim_date", market_dir)
    )
