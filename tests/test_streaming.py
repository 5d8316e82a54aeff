"""Streaming results must match batch results regardless of input batching, order or replays."""

import datetime as dt
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundlake import cli
from fundlake.errors import StaleCheckpointError
from fundlake.jobs import arrivals, warehouse_load
from fundlake.jobs.compaction import compact_store
from fundlake.operators.cleaning import clean_prices
from fundlake.operators.panel import daily_panel
from fundlake.plans.defaults import AS_OF
from fundlake.sources import schemas
from fundlake.sources.batch_folders import BatchTable
from fundlake.streaming import prices, refresh
from fundlake.streaming.runner import create_file_source
from tests.comparing import assert_same_rows, rows_written, run_named_sql, tuples
from tests.market import (
    build_market,
    append_parquet_file,
    build_payload_body,
    shuffle_and_split,
    to_raw_table,
)

# Each case is (reference SQL statement, source table, streaming job entry point).
UPSERT_STREAM_CASES = [
    ("nav_refresh_stream", "nav_payloads", arrivals.refresh_nav),
    ("nav_incremental_merge", "nav_history", arrivals.merge_prices),
    ("stream_drawdown_monitor", "nav_history", arrivals.monitor_drawdowns),
    ("stream_daily_flows", "investor_transactions", arrivals.track_daily_flows),
    ("stream_sip_status", "investor_transactions", arrivals.track_sip_status),
]


@pytest.fixture
def folders(tmp_path):
    return {
        "landing_dir": str(tmp_path / "landing"),
        "store_dir": str(tmp_path / "store"),
    }


@pytest.mark.parametrize(
    ("statement", "source", "job"),
    UPSERT_STREAM_CASES,
    ids=[name for name, *_ in UPSERT_STREAM_CASES],
)
def test_stream_matches_batch_after_out_of_order_input_replay_and_compaction(
    spark, market_dir, tmp_path, folders, monkeypatch, statement, source, job
):
    extra_kwargs = {
        "stream_daily_flows": {"input_dir": market_dir},
        "stream_sip_status": {"as_of": AS_OF},
    }
    job_kwargs = folders | extra_kwargs.get(statement, {})
    first_batch, second_batch = shuffle_and_split(build_market()[source], 2)
    append_parquet_file(tmp_path / "landing", first_batch)
    job(spark, **job_kwargs)

    original_append = BatchTable.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        if table.path.startswith(str(tmp_path)):
            raise RuntimeError("stopped before the batch was committed")

    append_parquet_file(tmp_path / "landing", second_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "append", append_then_fail)
        job(spark, **job_kwargs)
    expected = run_named_sql(statement, market_dir)
    assert_same_rows(job(spark, **job_kwargs), expected)

    for superseded in compact_store(spark, folders["store_dir"]).collect():
        shutil.rmtree(superseded.folder)
    assert not list((tmp_path / "store").glob("*/batch=*"))
    assert_same_rows(job(spark, **job_kwargs), expected)


def test_new_files_are_not_treated_as_replay_after_checkpoint_loss(
    spark, market_dir, tmp_path, folders
):
    first_batch, second_batch = shuffle_and_split(
        build_market()["investor_transactions"], 2
    )
    append_parquet_file(tmp_path / "landing", first_batch)
    arrivals.track_sip_status(spark, **folders)
    append_parquet_file(tmp_path / "landing", second_batch)
    moved_store = tmp_path / "moved"
    shutil.copytree(
        tmp_path / "store", moved_store, ignore=shutil.ignore_patterns("checkpoints")
    )
    job_kwargs = folders | {"store_dir": str(moved_store), "as_of": AS_OF}
    # A scheduler retry must also fail.
    for _ in range(2):
        with pytest.raises(StaleCheckpointError, match="holds batch 0"):
            arrivals.track_sip_status(spark, **job_kwargs)

    shutil.copytree(tmp_path / "store" / "checkpoints", moved_store / "checkpoints")
    expected = run_named_sql("stream_sip_status", market_dir)
    assert_same_rows(arrivals.track_sip_status(spark, **job_kwargs), expected)


def test_transactions_are_appended_to_warehouse_exactly_once(
    spark, market_dir, tmp_path
):
    initial_batch, *later_batches = shuffle_and_split(
        build_market()["investor_transactions"], 3
    )
    raw_dir = shutil.copytree(
        market_dir, tmp_path / "raw", ignore=shutil.ignore_patterns("investor_*")
    )
    append_parquet_file(raw_dir / "investor_transactions.parquet", initial_batch)
    warehouse = warehouse_load.load_tables(
        spark, str(raw_dir), str(tmp_path / "warehouse")
    )
    for batch in later_batches:
        append_parquet_file(tmp_path / "landing", batch)
        arrivals.load_transactions(spark, str(tmp_path / "landing"), warehouse.path)
    # Delete the last batch's commit file so Spark treats the batch as incomplete and replays it.
    for commit_file in (tmp_path / "warehouse" / "checkpoints").glob("*/commits/*1*"):
        commit_file.unlink()
    arrivals.load_transactions(spark, str(tmp_path / "landing"), warehouse.path)
    for table_name, statement in (
        ("fact_transactions", "clean_transactions"),
        ("dim_date", "build_dim_date"),
    ):
        assert_same_rows(
            warehouse.sql(f"SELECT * FROM {table_name}"),
            run_named_sql(statement, market_dir),
        )


def payments(day, count):
    rows = [
        (f"I{i}", f"2025-03-{day:02}", 1, "SIP", "10", None, None) for i in range(count)
    ]
    return to_raw_table(schemas.INVESTOR_TRANSACTIONS, rows)


def quotes(day, count):
    rows = [
        (day * 10_000 + code, code, f"2025-03-{day:02}", str(day))
        for code in range(count)
    ]
    return to_raw_table(schemas.NAV_HISTORY, rows)


def fetches(day, count):
    body = build_payload_body((f"{day:02}-03-2025", "10"))
    fetched_at = dt.datetime(2025, 3, day, tzinfo=dt.UTC)
    return to_raw_table(
        schemas.NAV_PAYLOADS,
        [(day * 10_000 + n, n, "", fetched_at, 200, body) for n in range(count)],
    )


@pytest.mark.parametrize(
    ("job", "delivery", "rows_per_row"),
    [
        (arrivals.track_sip_status, payments, 1),
        (arrivals.refresh_nav, fetches, 1),
        (arrivals.merge_prices, quotes, 2),
        (arrivals.monitor_drawdowns, quotes, 3),
    ],
)
def test_rows_written_are_proportional_to_batch_size(
    spark, tmp_path, folders, job, delivery, rows_per_row
):
    append_parquet_file(tmp_path / "landing", delivery(1, 3000))
    job(spark, **folders)
    append_parquet_file(tmp_path / "landing", delivery(2, 50))
    with rows_written(tmp_path / "store") as row_counts:
        assert job(spark, **folders).count() >= 3000
    assert 50 <= sum(row_counts) <= 50 * rows_per_row + 1


@pytest.mark.parametrize(
    ("job", "delivery"),
    [(arrivals.track_sip_status, payments), (arrivals.refresh_nav, fetches)],
)
def test_batch_does_not_read_previous_batch_output(
    spark, tmp_path, folders, job, delivery
):
    append_parquet_file(tmp_path / "landing", delivery(1, 5))
    job(spark, **folders)
    backups = {
        path: path.read_bytes()
        for path in (tmp_path / "store").glob("*/batch=0/*.parquet")
    }
    for path in backups:
        path.write_text("unreadable, as made up for the test")
    append_parquet_file(tmp_path / "landing", delivery(2, 7))
    result_df = job(spark, **folders)
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups and result_df.count() == 7


def test_prices_without_line_numbers_are_ordered_by_file_name_and_row(
    spark, tmp_path, folders
):
    (tmp_path / "landing").mkdir()
    for name, navs in (("b", ["3", "4"]), ("a", ["2", "1"]), ("c", ["5"])):
        table = to_raw_table(
            schemas.NAV_HISTORY, [(None, 7, "2025-01-01", nav) for nav in navs]
        )
        pq.write_table(
            table.drop_columns("line_no"), tmp_path / "landing" / f"{name}.parquet"
        )
        stored_df = arrivals.merge_prices(spark, **folders)
    assert tuples(stored_df, "amfi_code", "nav") == [(7, 2.0)]


def test_csv_files_update_warehouse_regardless_of_arrival_order(spark, tmp_path):
    def write_csv(relative_path, *lines):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text("\n".join(lines))

    transaction_header = "investor_id,transaction_date,amfi_code,transaction_type,amount_inr,kyc_status,state"
    history_header = "date,nav,scheme_code,scheme_name"
    write_csv("raw/fund_master.csv", "amfi_code,scheme_name", "1,One")
    write_csv(
        "raw/nav_history.csv", "amfi_code,date,nav", "1,2025-01-01,1", "2,2025-01-01,7"
    )
    write_csv(
        "raw/investor_transactions.csv", transaction_header, "I,2025-01-01,1,SIP,5,,Goa"
    )
    job_dirs = [str(tmp_path / name) for name in ("landing", "warehouse")]
    tables = ["dim_fund", "fact_nav", "fact_transactions"]
    warehouse = warehouse_load.load_tables(
        spark, str(tmp_path / "raw"), job_dirs[1], tables
    )

    write_csv(
        "landing/nav_history/b [late].csv",
        "nav,date,amfi_code",
        "9,2025-01-01,1",
        "9,2025-01-03,1",
    )
    write_csv(
        "landing/fetched_histories/b.csv",
        history_header,
        "05-01-2025,8,2,x",
        "05-01-2025,9,2,x",
        "05-01-2025,0,1,x",
    )
    write_csv(
        "landing/investor_transactions/a.csv",
        transaction_header,
        'I,2025-02-01,2,sip,6,,"Two\nlines"',
    )
    assert cli.main(["update", *job_dirs]) == 0
    write_csv(
        "landing/nav_history/a.csv",
        "amfi_code,date,nav",
        "1,2025-01-03,3",
        "2,2025-01-06,9",
    )
    write_csv(
        "landing/nav_history/c.csv",
        "date,nav,amfi_code",
        "2025-01-04,4,1",
        "2025-01-04,9,1",
    )
    write_csv("landing/fetched_histories/a.csv", history_header, "01-01-2025,9,2,older")
    write_csv("landing/investor_transactions/empty.csv")
    assert tuples(arrivals.update_warehouse(spark, *job_dirs)) == [
        ("fact_nav", "2025-01", 5, 2, 1, 5, 1 + 1 + 3 + 4 + 8),
        ("fact_transactions", "2025-01", 1, 1, 0, 1, 5),
        ("fact_transactions", "2025-02", 1, 1, 1, 1, 6),
    ]
    assert tuples(warehouse.table("fact_transactions"), "state") == [
        ("Goa",),
        ("Two\nlines",),
    ]


def test_late_price_replaces_forward_filled_values_until_next_price(
    spark, frame, tmp_path
):
    batches = [
        [
            (5, 1, "2024-12-30", "1"),
            (6, 1, "2025-01-03", "3"),
            (7, 2, "2025-01-01", "7"),
        ],
        [
            (8, 1, "2025-01-01", "2"),
            (9, 1, "2025-01-03", "9"),
            (4, 1, "2024-12-30", "4"),
        ],
        [
            (3, 1, "2025-01-05", "5"),
            (2, 1, "2024-12-28", "8"),
            (1, 2, "2025-01-01", "bad"),
        ],
    ]
    for batch in batches:
        prices.merge_daily_prices(frame(batch, schemas.NAV_HISTORY), str(tmp_path))
    stored_rows = tuples(prices.read_daily_prices(spark, str(tmp_path)))
    assert [nav for _, _, nav, _ in stored_rows] == [8, 8, 4, 4, 2, 2, 3, 3, 5, 7]


def test_incremental_merge_of_sparse_multi_year_prices_matches_full_rebuild(
    spark, frame, tmp_path
):
    rng, all_rows = random.Random(2), []
    line_numbers = iter(rng.sample(range(1000), 1000))
    for years in ([2022], [2025], [2024, 2025], [2021, 2023], [2025]):
        dates = [
            f"{year}-{day}"
            for year in years
            for day in ("01-01", "01-02", "06-15", "12-31")
        ]
        batch = [
            (
                next(line_numbers),
                rng.randrange(40),
                rng.choice(dates),
                str(rng.randrange(1, 999)),
            )
            for _ in range(40)
        ]
        prices.merge_daily_prices(frame(batch, schemas.NAV_HISTORY), str(tmp_path))
        all_rows += batch
    rebuilt_df = daily_panel(clean_prices(frame(all_rows, schemas.NAV_HISTORY)))
    stored_df = prices.read_daily_prices(spark, str(tmp_path))
    assert_same_rows(stored_df, rebuilt_df.select(*stored_df.columns))


def test_reload_updates_the_warehouse_and_logs_runs_and_failures(
    spark, market_dir, tmp_path
):
    tables = ["dim_date", "fact_nav"]
    warehouse = warehouse_load.load_tables(
        spark, market_dir, str(tmp_path / "warehouse"), tables
    )
    sorted_payloads = build_market()["nav_payloads"].sort_by(
        [("fetched_at", "descending")]
    )
    for batch in (sorted_payloads[:-7], sorted_payloads[-7:]):
        append_parquet_file(tmp_path / "landing", batch)
    for _ in range(2):
        stream_df = create_file_source(
            spark, schemas.NAV_PAYLOADS, str(tmp_path / "landing"), 1
        )
        with rows_written(tmp_path / "warehouse") as row_counts:
            summary_df = refresh.refresh_and_reload(
                stream_df, str(tmp_path / "store"), warehouse.path
            )
        assert_same_rows(
            summary_df, run_named_sql("nav_refresh_and_reload", market_dir)
        )
    assert row_counts == [], "the second run had nothing to do"

    date_ids = [
        date_id
        for (date_id,) in warehouse.table("dim_date").select("date_id").collect()
    ]
    assert len(date_ids) == len(set(date_ids))
    assert {row.date for row in warehouse.table("fact_nav").collect()} <= set(date_ids)
    run_log = (
        pq.read_table(tmp_path / "store" / refresh.RUN_LOG_TABLE)
        .sort_by("started_at")
        .to_pydict()
    )
    assert (run_log["outcome"], run_log["batches"]) == (["succeeded"] * 2, [2, 0])
    failed_ids = pq.read_table(tmp_path / "store" / refresh.FAILED_FETCHES_TABLE)[
        "fetch_id"
    ].to_pylist()
    usable_ids = run_named_sql("usable_payloads", market_dir)["fetch_id"].to_pylist()
    assert set(failed_ids) == set(sorted_payloads["fetch_id"].to_pylist()) - set(
        usable_ids
    )

    warehouse_load.load_tables(spark, market_dir, warehouse.path, ["fact_nav"])
    restored_df = refresh.refresh_and_reload(
        stream_df, str(tmp_path / "store"), warehouse.path
    )
    assert_same_rows(restored_df, run_named_sql("nav_refresh_and_reload", market_dir))
