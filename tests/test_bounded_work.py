"""Test that task memory, shuffle volume and output size stay bounded. All data is synthetic."""

import datetime as dt
import gzip
import re
import threading

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fundlake import runtime
from fundlake.jobs import arrivals, ingestion, inputs, reports, warehouse_load, weekly
from fundlake.operators import (
    cleaning,
    frames,
    payloads,
    selection,
    similarity,
    updates,
)
from fundlake.plans.registry import all_queries
from fundlake.sources.schemas import INVESTOR_TRANSACTIONS, NAV_HISTORY
from fundlake.streaming import prices
from tests.comparing import tuples
from tests.market import to_raw_table


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_shuffle_partition_count(df):
    """Return the number of partitions requested for the plan's final shuffle."""
    return int(
        re.search(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df).split("Exchange")[1]
        )[1]
    )


def spy_on_calls(monkeypatch, target, name):
    """Wrap a function in a pass-through spy and return the list that records its call arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_trigrams_and_keywords_are_not_broadcast(spark, market_dir, monkeypatch):
    compare_calls = spy_on_calls(monkeypatch, selection, "compare_in_tiles")
    universe_df = all_queries()["select_universe"](spark, market_dir)
    for df in (universe_df, *compare_calls[0][:2]):
        assert not re.search(
            r"BroadcastHashJoin \[(trigram|keyword)\]", get_physical_plan(df)
        )


def test_series_is_shuffled_once_per_pivot_batch(spark, monkeypatch):
    codes, days = np.divmod(np.arange(300 * 20), 20)
    returns = np.random.default_rng(3).normal(0, 0.01, len(codes))
    table = pa.table({"amfi_code": codes, "day": days, "daily_return": returns})
    returns_df = spark.createDataFrame(table).selectExpr(
        "*", "date_from_unix_date(day) AS date", "date_from_unix_date(19) AS last_date"
    )
    compare_calls = spy_on_calls(monkeypatch, similarity, "compare_in_tiles")
    single_batch_df, multi_batch_df = (
        similarity.find_correlated_funds(returns_df, days=20, shard_size=size).drop(
            "correlation"
        )
        for size in (2000, 7)
    )
    assert compare_calls[0][0].count() == 300
    assert tuples(single_batch_df) == tuples(multi_batch_df)


def test_price_sort_partitions_scale_with_input_size(spark, market_dir, monkeypatch):
    input_bytes = inputs.files.size_in_bytes(spark, f"{market_dir}/nav_history.parquet")
    monkeypatch.setattr(inputs, "PRICE_BYTES_PER_TASK", 100)
    plan = get_physical_plan(all_queries()["rolling_sharpe"](spark, market_dir))
    assert (
        f"hashpartitioning(amfi_code, {input_bytes // 100}), REPARTITION_BY_NUM" in plan
    )


def test_price_write_partitions_scale_with_input_size(
    spark, market_dir, tmp_path, monkeypatch
):
    input_bytes = inputs.files.size_in_bytes(spark, f"{market_dir}/nav_history.parquet")
    monkeypatch.setattr(inputs, "PRICE_BYTES_PER_TASK", input_bytes // 20)
    create_calls = spy_on_calls(monkeypatch, warehouse_load.BatchTable, "create")
    warehouse_load.load_tables(spark, market_dir, str(tmp_path), ["fact_nav"])
    assert create_calls[0][1].rdd.getNumPartitions() >= 20


def test_transactions_are_partitioned_by_year_without_sort(spark, market_dir, tmp_path):
    warehouse = warehouse_load.load_tables(
        spark, market_dir, str(tmp_path), ["fact_transactions"]
    )
    assert len(warehouse.storage("fact_transactions").years()) > 1
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(n).physicalPlanDescription()
        for n in reversed(range(executions.size()))
    )
    write_plan = next(
        plan for plan in plans if "WriteFiles" in plan and str(tmp_path) in plan
    )
    assert "Sort" not in write_plan


def test_upsert_shuffles_only_dates_shared_across_batches(spark, frame):
    jan_1, jan_2, jan_3 = (dt.date(2025, 1, day) for day in (1, 2, 3))
    schema = "code long, year int, date date, nav double"
    existing_df = frame(
        [(1, 2025, jan_1, 1.0), (1, 2025, jan_2, 1.0), (2, 2025, jan_2, 5.0)], schema
    )
    changes_df = frame(
        [
            (1, 2025, jan_2, 2.0, 0.0),
            (1, 2025, jan_2, None, 1.0),
            (1, 2025, jan_3, 3.0, 1.0),
        ],
        f"{schema}, batch double",
    )
    upserted_df = updates.upsert_daily_rows(existing_df, changes_df, "code")
    assert {(row.code, row.date): row.nav for row in upserted_df.collect()} == {
        (1, jan_1): 1,
        (1, jan_2): None,
        (1, jan_3): 3,
        (2, jan_2): 5,
    }
    assert upserted_df.count() == 4
    assert (
        "Exchange"
        not in get_physical_plan(upserted_df.select("*")).partition("LeftAnti")[0]
    )
    assert (
        updates.replace_groups(existing_df, changes_df.limit(0), "code") is existing_df
    )


def assert_gzipped(directory):
    """Assert that the gzipped CSV part files total less than half their uncompressed size."""
    parts = [part.read_bytes() for part in directory.glob("*/part-*")]
    assert 2 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)


def test_warehouse_csv_copies_are_compressed(spark, market_dir, tmp_path):
    warehouse_load.rebuild_warehouse(spark.newSession(), market_dir, str(tmp_path))
    assert_gzipped(tmp_path / "processed")


def test_compressed_landing_files_preserve_all_rows(spark, market_dir, tmp_path):
    ingestion.land_as_csv(spark, market_dir, str(tmp_path), compressed=True)
    assert_gzipped(tmp_path)
    landed_df, source_df = (
        inputs.Inputs(spark, path).prices() for path in (str(tmp_path), market_dir)
    )
    assert tuples(landed_df) == tuples(source_df)


def test_exports_are_compressed(spark, market_dir, tmp_path):
    ingestion.export_processed(spark, market_dir, str(tmp_path))
    assert_gzipped(tmp_path)


def get_broadcast_columns(spark, query_name, data_dir):
    """Run a query and return the column names from all broadcasts planned during the run."""

    def get_query_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        query_runs = (
            run
            for run in map(executions.apply, range(executions.size()))
            if run.description() == query_name
        )
        return "\n".join(run.physicalPlanDescription() for run in query_runs)

    spark.sparkContext.setJobDescription(query_name)
    try:
        all_queries()[query_name](spark, data_dir).collect()
    finally:
        spark.sparkContext.setJobDescription(None)
    assert "request_id" in (plan_text := get_query_plans())
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan_text
    )
    return set(re.findall(r"(\w+)#", " ".join(broadcast_inputs)))


def test_weight_sheets_do_not_broadcast_requests_or_fund_names(spark, market_dir):
    broadcast_columns = get_broadcast_columns(
        spark, "frontier_weight_sheets", market_dir
    )
    assert not broadcast_columns & {"request_id", "funds", "fund_name", "csv"}


def test_optimizer_does_not_broadcast_requests_or_fund_names(spark, market_dir):
    broadcast_columns = get_broadcast_columns(
        spark, "portfolio_optimizer_run", market_dir
    )
    assert not broadcast_columns & {"request_id", "funds", "fund_name", "target_return"}


def test_weekly_run_does_not_broadcast_requests_or_fund_names(spark, market_dir):
    broadcast_columns = get_broadcast_columns(spark, "weekly_run", market_dir)
    assert not broadcast_columns & {"request_id", "funds", "fund_name", "target_return"}


def spy_on_foreground_calls(monkeypatch, target, name):
    """Like ``spy_on_calls``, but ignore calls from queries running on background threads."""
    calls = []
    original = getattr(target, name)
    test_thread = threading.current_thread()

    def spy(*args):
        if threading.current_thread() is test_thread:
            calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_incoming_prices_shuffle_once_with_partitions_scaled_to_row_count(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(cleaning, "CROWDED_FUND_ROWS", 10)
    skewed_rows = [(line, 1, "2025-01-01", str(line)) for line in range(100, 3, -1)]
    regular_rows = [
        (3, 2, "2025-01-01", "7"),
        (2, 2, "2025-01-01", "8"),
        (1, 2, "2025-01-03", "9"),
    ]
    checkpoint_calls = spy_on_foreground_calls(
        monkeypatch, prices, "checkpoint_counting"
    )
    repartition_calls = spy_on_foreground_calls(monkeypatch, prices, "in_bounded_tasks")
    append_calls = spy_on_foreground_calls(
        monkeypatch, warehouse_load.BatchTable, "append"
    )
    prices.merge_daily_prices(
        frame(skewed_rows + regular_rows, NAV_HISTORY), str(tmp_path)
    )
    stored_rows = prices.read_daily_prices(spark, str(tmp_path)).collect()
    assert sorted((row.amfi_code, row.date.day, row.nav) for row in stored_rows) == [
        (1, 1, 4),
        (2, 1, 8),
        (2, 2, 8),
        (2, 3, 9),
    ]
    assert "Exchange" not in get_physical_plan(checkpoint_calls[0][0])
    assert repartition_calls[0][0].count() == 4
    assert append_calls[0][1].rdd.getNumPartitions() >= 50


def test_csv_rows_are_numbered_without_shuffle(spark, tmp_path):
    (tmp_path / "nav_history.csv").write_text("amfi_code,date,nav\n1,2025-01-01,10\n")
    history_df = inputs.Inputs(spark, str(tmp_path)).read(NAV_HISTORY)
    assert "Exchange hashpartitioning" not in get_physical_plan(history_df)


def get_compression_codecs(directory):
    footers = (pq.read_metadata(part) for part in directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_warehouse_tables_use_zstd_compression(spark, market_dir, tmp_path):
    warehouse_load.load_tables(spark, market_dir, str(tmp_path), ["fact_transactions"])
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_large_price_file_shuffles_once_without_map_side_aggregation(
    spark, market_dir, monkeypatch
):
    expected = tuples(inputs.Inputs(spark, market_dir).daily_prices())
    monkeypatch.setattr(
        inputs.files, "size_in_bytes", lambda *_: inputs.PRICE_BYTES_PER_TASK
    )
    daily_prices_df = inputs.Inputs(spark, market_dir).daily_prices()
    _, scan_plan = get_physical_plan(daily_prices_df).split("Exchange")
    assert "Aggregate" not in scan_plan
    assert tuples(daily_prices_df) == expected


def test_skewed_fund_is_deduplicated_before_repartitioning(frame, monkeypatch):
    monkeypatch.setattr(cleaning, "CROWDED_FUND_ROWS", 10)
    skewed_rows = [(line, 1, "2025-01-01", str(line - 5)) for line in range(50, 3, -1)]
    other_rows = [
        (1, None, "2025-01-01", "3"),
        (3, 2, "2025-01-01", "7"),
        (2, 2, "2025-01-01", "8"),
    ]
    raw_df = frame(skewed_rows + other_rows, NAV_HISTORY)
    assert (
        cleaning.deduplicate_skewed_funds(cleaning.valid_prices(raw_df), raw_df).count()
        == 3
    )
    assert dict(cleaning.clean_prices(raw_df, 4).drop("date").collect()) == {1: 1, 2: 8}


def test_fetched_price_cleaning_partitions_scale_with_row_count(
    spark, market_dir, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    fetched_prices_calls = spy_on_foreground_calls(
        monkeypatch, payloads, "fetched_prices"
    )
    all_queries()["nav_refresh_and_reload"](spark, market_dir)
    fetched_df = fetched_prices_calls[0][0]
    assert get_shuffle_partition_count(fetched_df) >= fetched_df.count() / 2


def test_analytics_sort_in_bounded_partitions_and_compress_output(
    spark, market_dir, tmp_path, monkeypatch
):
    path = str(tmp_path / "warehouse")
    warehouse = warehouse_load.load_tables(
        spark, market_dir, path, reports.ANALYTICS_TABLES
    )
    monkeypatch.setattr(
        frames, "ROWS_PER_TASK", warehouse.table("fact_nav").count() // 20
    )
    panel_calls = spy_on_foreground_calls(monkeypatch, reports.panel, "daily_panel")
    reports.run_advanced_analytics(spark, path, str(tmp_path / "results"))
    assert get_shuffle_partition_count(panel_calls[0][0]) >= 20
    assert get_compression_codecs(tmp_path / "results") == {"ZSTD"}


def test_moving_average_partitions_scale_with_row_count(
    spark, market_dir, tmp_path, monkeypatch
):
    path = str(tmp_path / "warehouse")
    warehouse = warehouse_load.load_tables(
        spark, market_dir, path, reports.REPORT_PACK_TABLES
    )
    monkeypatch.setattr(
        frames, "ROWS_PER_TASK", warehouse.table("fact_nav").count() // 20
    )
    save_calls = spy_on_foreground_calls(monkeypatch, reports, "_save")
    reports.run_report_pack(spark, path, str(tmp_path / "results"))
    assert (
        get_shuffle_partition_count(save_calls[0][1]["nav_moving_average"].rows) >= 20
    )


def test_warehouse_load_scans_prices_in_small_splits(
    spark, market_dir, tmp_path, monkeypatch
):
    input_bytes = inputs.files.size_in_bytes(spark, f"{market_dir}/nav_history.parquet")
    monkeypatch.setattr(runtime, "SMALL_SPLIT_BYTES", input_bytes // 20)
    stage_calls = spy_on_calls(monkeypatch, warehouse_load, "_stage")
    warehouse = warehouse_load.load_tables(
        spark, market_dir, str(tmp_path), ["fact_nav"]
    )
    (load_inputs,) = (
        source for source, staged in stage_calls if str(tmp_path) in str(staged)
    )
    assert load_inputs.read(NAV_HISTORY).rdd.getNumPartitions() >= 20
    default_inputs = inputs.Inputs(spark, market_dir)
    assert default_inputs.read(NAV_HISTORY).rdd.getNumPartitions() < 20
    assert tuples(warehouse.table("fact_nav")) == tuples(default_inputs.daily_prices())


def test_small_splits_preserve_session_config(spark, market_dir, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_SPLIT_BYTES", 1000)
    session = spark.newSession()
    for name, value in (
        ("session.timeZone", "Asia/Kolkata"),
        ("files.maxPartitionBytes", "1m"),
    ):
        session.conf.set(f"spark.sql.{name}", value)
        assert (
            runtime.with_small_splits(session, [market_dir]).conf.get(
                f"spark.sql.{name}"
            )
            == value
        )


def test_weekly_summary_partitions_scale_with_row_count(
    spark, market_dir, tmp_path, monkeypatch
):
    path = str(tmp_path / "warehouse")
    warehouse_load.load_tables(spark, market_dir, path, reports.PRICE_TABLES)
    expected = tuples(
        weekly.publish_weekly_summary(spark, path, str(tmp_path / "usual"))
    )
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 4)
    summary_calls = spy_on_foreground_calls(
        monkeypatch, weekly.price_reports, "weekly_summary"
    )
    assert (
        tuples(weekly.publish_weekly_summary(spark, path, str(tmp_path / "small")))
        == expected
    )
    week_df = summary_calls[0][0]
    assert week_df.rdd.getNumPartitions() >= week_df.count() / 4 > 2


def test_incoming_transactions_are_written_in_small_splits_without_caching(
    spark, tmp_path, monkeypatch
):
    # Use more year partitions than a task has concurrent file writers, forcing it to sort.
    years = range(1980, 2020)
    landing_path = tmp_path / "landed.parquet"
    rows = [("A", f"{year}-01-01", 1, "SIP", "5", "Goa", "Verified") for year in years]
    pq.write_table(to_raw_table(INVESTOR_TRANSACTIONS, rows * 2), landing_path)
    monkeypatch.setattr(runtime, "SMALL_SPLIT_BYTES", landing_path.stat().st_size // 10)
    writes = []
    original_append = warehouse_load.BatchTable.append

    def spy(table, batch_df, *args):
        if str(tmp_path) in table.path and table.path.endswith("fact_transactions"):
            writes.append(
                (batch_df.storageLevel.useMemory, batch_df.rdd.getNumPartitions() >= 10)
            )
        original_append(table, batch_df, *args)

    monkeypatch.setattr(warehouse_load.BatchTable, "append", spy)
    totals_df = arrivals.load_transactions(
        spark, str(landing_path), str(tmp_path / "warehouse")
    )
    assert sorted(totals_df.collect()) == [(year, "SIP", 2, 10.0) for year in years]
    assert writes == [(False, True)]
