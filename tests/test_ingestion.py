"""Tests for reading, inspecting and profiling raw files. All malformed data is synthetic."""

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from fundlake.errors import MissingInputError
from fundlake.jobs import ingestion, inspection
from fundlake.jobs.inputs import Inputs
from fundlake.operators import quality
from fundlake.sources import schemas
from fundlake.sources.csv_files import read_csv, write_csv
from fundlake.sources.raw import RawDatasetReader
from tests.comparing import tuples
from tests.market import build_market, append_parquet_file, to_raw_table

REQUIRED_CSV_DATASETS = [
    d for d in schemas.CSV_DATASETS if d not in schemas.OPTIONAL_DATASETS
]


def typed(value, column_type):
    """Cast a raw value to its column type in plain Python, returning None if it is missing or invalid."""
    if value is None or value == "":
        return None
    try:
        if column_type == schemas.DATE_TEXT:
            text = value.strip()
            return (
                dt.date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        if column_type in (schemas.NUMBER_TEXT, "double"):
            return float(value) if math.isfinite(float(value)) else None
    except ValueError:
        return None
    return value


@pytest.mark.answers("raw_csv_ingest")
def test_typed_tables_keep_all_rows_and_null_only_unparseable_values(answer):
    market, expected = build_market(), []
    for dataset in REQUIRED_CSV_DATASETS:
        for name, column_type in dataset.columns.items():
            parsed = [
                typed(value, column_type)
                for value in market[dataset.name][name].to_pylist()
            ]
            data_type = {schemas.DATE_TEXT: "date", schemas.NUMBER_TEXT: "double"}.get(
                column_type, column_type
            )
            counts = (len(parsed), parsed.count(None), len(set(parsed) - {None}))
            expected.append((dataset.name, name, data_type, *counts))
    profile = [tuple(row.values()) for row in answer("raw_csv_ingest").to_pylist()]
    assert sorted(profile) == sorted(expected)


def test_csv_round_trip_preserves_arbitrary_text(spark, frame, tmp_path):
    texts = [
        'a "b"',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " a\t",
        "\\",
        '\\"',
        "#a",
        "é ₹",
    ]
    texts += ["NA", "null", '""', "\ufeffa", "x" * 9000]
    df = frame(
        [(text, text) for text in texts] + [(None, None)], "first string, last string"
    )
    write_csv(df, str(tmp_path / "texts"))
    assert tuples(read_csv(spark, str(tmp_path / "texts"))) == tuples(df)


def test_spreadsheet_csv_is_read_by_column_name_and_in_file_order(spark, tmp_path):
    lines = [
        "nav,date,note,amfi_code",
        "NA,2024-01-02,,7",
        "9,2024-01-02,,7.0",
        "8,2024-01-02,,7",
    ]
    (tmp_path / "02_nav_history.csv").write_bytes(
        "\r\n".join(lines).encode("utf-8-sig")
    )
    assert tuples(Inputs(spark, str(tmp_path)).prices()) == [
        (7, dt.date(2024, 1, 2), 9.0)
    ]


@pytest.mark.parametrize("extension", ["csv", "parquet"])
def test_generated_line_numbers_are_ordered_by_file_name_not_size(
    spark, tmp_path, extension
):
    folder = tmp_path / "with space" / f"nav_history.{extension}"
    folder.mkdir(parents=True)
    for file_index, navs in enumerate(
        [["1", "2"], [str(nav) for nav in range(3, 900)]]
    ):
        if extension == "csv":
            (folder / f"part-{file_index}.csv").write_text("\n".join(["nav", *navs]))
        else:
            append_parquet_file(
                folder,
                to_raw_table(schemas.NAV_HISTORY, [{"nav": n} for n in navs]).select(
                    ["nav"]
                ),
            )
    df = RawDatasetReader(spark, str(folder.parent)).read(schemas.NAV_HISTORY)
    assert [int(nav) for _, nav in tuples(df)] == list(range(1, 900))


def test_single_line_and_multiline_csv_files_are_split_and_numbered_in_order(
    spark, tmp_path
):
    folder = tmp_path / "02_nav_history.csv"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "nav,note\n" + "".join(f'{nav},"a, ""b"""\n' for nav in range(500))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert read_csv(session, str(folder)).rdd.getNumPartitions() > 5

    (folder / "b [1].csv").write_text(
        "nav,note\n" + "".join(f'{nav},"a\nb"\n' for nav in range(500, 900))
    )
    reader = RawDatasetReader(session, str(tmp_path))
    assert reader.scan(schemas.NAV_HISTORY).rdd.getNumPartitions() > 5
    assert [int(nav) for _, nav, _ in tuples(reader.read(schemas.NAV_HISTORY))] == list(
        range(900)
    )


def test_errors_list_missing_inputs_and_columns(spark, tmp_path):
    (tmp_path / "02_nav_history.csv").write_text("amfi_code,date\n1,2024-01-02\n")
    with pytest.raises(MissingInputError, match="fund_master, aum_by_fund_house"):
        ingestion.ingest(spark, str(tmp_path), str(tmp_path / "typed"))
    with pytest.raises(MissingInputError, match="nav_history: nav"):
        RawDatasetReader(spark, str(tmp_path)).read_typed(schemas.NAV_HISTORY)
    assert not (tmp_path / "typed").exists()


@pytest.mark.answers("raw_file_inspection")
def test_inspection_describes_each_landed_dataset(answer):
    market = build_market()
    reports = {row["dataset"]: row for row in answer("raw_file_inspection").to_pylist()}
    assert set(reports) == {dataset.name for dataset in REQUIRED_CSV_DATASETS}
    for name, report in reports.items():
        assert (report["row_count"], report["column_count"]) == market[name].shape
        assert report["column_names"] == market[name].column_names
        assert len(report["column_types"]) == report["column_count"]
        assert (
            report["size_bytes"] > 0
            and len(report["preview"]) == 2
            and report["error"] is None
        )


def test_inspection_reports_unreadable_datasets_and_continues(spark, tmp_path):
    contents = {
        "01_good.csv": 'id,price,note\n1,2.5,"two\nlines"\n',
        "02_empty.csv": "",
        "03_ragged.csv": "a,b\n1,2\n3,4\n5,6\n7,8,9\n",
        "notes.csv": "a\n1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    valid, empty, ragged = inspection.inspect_folder(spark, str(tmp_path)).collect()
    assert (valid.row_count, valid.column_types, valid.error) == (
        1,
        ["int", "double", "string"],
        None,
    )
    assert valid.preview == ['1,2.5,"two\nlines"']
    for unreadable in (empty, ragged):
        assert unreadable.error and unreadable.row_count is None


@pytest.mark.answers("raw_quality_report")
@pytest.mark.parametrize("tables", ["market", "sf0.001"])
def test_quality_report_matches_pandas_reference(answer, data_dirs, tables):
    expected = []
    for dataset in (
        "fund_master",
        "nav_history",
        "scheme_performance",
        "investor_transactions",
    ):
        df = pq.read_table(f"{data_dirs[tables]}/{dataset}.parquet").to_pandas()
        df = df.drop(columns="line_no", errors="ignore")
        missing = df.isna() | df.isin(["", "NA", "N/A", "NaN", "null"])
        duplicate_count = df.astype(object).mask(missing, "").duplicated().sum()
        top_missing_counts = (
            missing.sum().sort_values(ascending=False, kind="stable").head(10)
        )
        for position, (column, count) in enumerate(top_missing_counts.items(), 1):
            expected.append(
                (dataset, column, position, count, len(df), duplicate_count)
            )
    report = [
        tuple(row.values()) for row in answer("raw_quality_report", tables).to_pylist()
    ]
    assert sorted(report) == sorted(expected)


def test_profiles_list_columns_of_empty_table(frame):
    empty_df = frame([], "a long")
    assert tuples(quality.profile_columns(empty_df)) == [("a", "bigint", 0, 0, 0)]
    assert tuples(quality.profile_missing_values(empty_df)) == [("a", 1, 0, 0, 0)]
    assert tuples(quality.estimate_cardinality(empty_df)) == [("a", 0, 0)]


def test_validation_finds_key_columns_by_name_and_skips_missing_ones(frame):
    master = frame(
        [(code, "x") for code in range(8)], "Scheme_Code long, main_category string"
    )
    history = frame([(1,), (99,), (None,)], "amfi long")
    assert tuples(quality.validate_master(master, history)) == [
        (None, 1, None, 8, 2, 7, [0, 2, 3, 4, 5], False)
    ]
    assert tuples(quality.validate_master(master, history.toDF("id"))) == [
        (None, 1, *[None] * 6)
    ]


def test_deduplication_skips_missing_datasets_and_overwrites_output(spark, tmp_path):
    (tmp_path / "05_category_inflows.csv").write_text(
        "month,net_inflow_crore\na,1\na,1\na,1.0\n"
    )
    for _ in range(2):
        report = ingestion.deduplicate(spark, str(tmp_path), str(tmp_path / "out"))
        assert tuples(report) == [
            ("category_inflows", "category_inflows_clean", 3, 2, 1)
        ]


def test_rejected_rows_are_saved_unchanged(spark, market_dir, tmp_path):
    ingestion.audit_rejections(spark, market_dir, str(tmp_path))
    raw_by_line_no = {
        row["line_no"]: row for row in build_market()["nav_history"].to_pylist()
    }
    rejected = pq.read_table(tmp_path / "nav_history_rejected").to_pylist()
    assert len({row.pop("reason") for row in rejected}) == 5
    assert rejected == [raw_by_line_no[row["line_no"]] for row in rejected]
