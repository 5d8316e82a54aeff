"""Tests for CSV files split across many tasks, compared with Python's csv reader. All data is synthetic."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from fundlake.functions.csv_text import infer_column_type
from fundlake.jobs import arrivals, inspection
from fundlake.sources import csv_records, schemas
from fundlake.sources.batch_folders import BatchTable
from fundlake.sources.csv_files import ORIGIN_COLUMN, group_files, read_csv
from fundlake.streaming.ledger import take_in_drops
from fundlake.streaming.stores import open_table
from tests.comparing import tuples
from tests.market import append_parquet_file, to_raw_table

# Raw CSV fields, covering every way a line can start or end inside a field.
CSV_FIELD_VALUES = [
    "",
    "plain",
    '5" disk',
    'a"b"c',
    '"a,b"',
    '"a ""b"""',
    '"\n"',
    '"a\n"',
    '"\n,""\n"',
]
CSV_FIELD_VALUES += [
    '"a\r\nb\rc"',
    '"\n\n \n#"',
    '"1,2\n3,4,5\n"""',
    '"é\n₹"',
    '"' + "long\n" * 300 + '"',
]


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def drop(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def test_multiline_files_are_split_preserving_rows_and_order(small_splits, tmp_path):
    rng, expected = random.Random(0), []
    file_formats = [
        ("", "\n"),
        ("\N{BYTE ORDER MARK}", "\r\n"),
        ("\n", "\n"),
        ("", "\r"),
    ]
    for name, (prefix, line_ending) in zip(
        ("a.csv", "b.csv", "c.csv", "d.csv"), file_formats
    ):
        records = [
            ",".join(rng.choices(CSV_FIELD_VALUES, [30] * 13 + [1], k=3))
            for _ in range(120)
        ]
        content = line_ending.join(
            [
                'x,"y\ny",z.z',
                *records[:9],
                "",
                *records[9:],
                f"1,2,{CSV_FIELD_VALUES[-1]}",
            ]
        )
        (tmp_path / name).write_bytes((prefix + content).encode())
        expected += [*filter(None, csv.reader(io.StringIO(content, newline="")))][1:]

    (group,) = group_files(small_splits, str(tmp_path))
    rows = group.scan().withColumn("task", spark_partition_id()).collect()
    assert group.columns.names == ["x", "y\ny", "z.z"]
    sorted_rows = sorted(rows, key=lambda row: row[ORIGIN_COLUMN])
    assert [[value or "" for value in row[:3]] for row in sorted_rows] == expected
    assert (
        len({row.task for row in rows if row[ORIGIN_COLUMN].file.endswith("a.csv")}) > 2
    )


@pytest.mark.parametrize("break_every", [1, 500])
def test_rows_per_task_are_bounded_for_large_multiline_file(
    spark, tmp_path, break_every
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    expected = [(f"{n:03}", "a b" if n % break_every else "a\nb") for n in range(1000)]
    drop(
        tmp_path / "long.csv", "id,note", *(f'{key},"{note}"' for key, note in expected)
    )
    rows = (
        read_csv(session, str(tmp_path))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == expected
    # A split holds 100 of these ten-byte records; multiline records are hash-partitioned.
    assert max(Counter(row.task for row in rows).values()) <= 150


def test_unclosed_quote_ends_at_eof_unless_record_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    drop(tmp_path / "cut.csv", "a,b", "1,2", '3,"cut', "off")
    assert tuples(read_csv(spark, str(tmp_path))) == [("1", "2"), ("3", "cut\noff")]
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 8)
    with pytest.raises(PySparkException, match="never to be closed in .*cut.csv"):
        read_csv(spark, str(tmp_path)).collect()


def test_inspection_of_split_file_matches_whole_file_read(small_splits, tmp_path):
    typical_record = (
        '1,1,1,2024-01-02,2024-01-02 00:00:00,true,,2025-01,2024-01-02,"two\nlines"'
    )
    last_record = (
        "-2,3000000000,2.5e3,2024-02-29,2024-01-02 10:11:12,FALSE,,2025-02,2024-02-30,7"
    )
    drop(
        tmp_path / "01_wide.csv",
        ",".join("abcdefghij"),
        *[typical_record] * 100,
        last_record,
    )
    unsplit_df = small_splits.read.csv(
        str(tmp_path),
        header=True,
        multiLine=True,
        inferSchema=True,
        dateFormat="yyyy-MM-dd",
        timestampFormat="yyyy-MM-dd[ HH:mm:ss]",
    )
    (report,) = inspection.inspect_folder(small_splits, str(tmp_path)).collect()
    assert [*zip(report.column_names, report.column_types)] == unsplit_df.dtypes
    assert report.column_types[:6] == [
        "int",
        "bigint",
        "double",
        "date",
        "timestamp",
        "boolean",
    ]
    assert (report.row_count, report.preview) == (101, [typical_record, typical_record])


def test_stream_detects_file_format_regardless_of_path_or_arrival_time(spark, tmp_path):
    landing = tmp_path / "landing"
    store = str(tmp_path / "store")
    landing.mkdir()
    assert arrivals.merge_prices(spark, str(landing), store).isEmpty()
    drop(landing / "2026-01-01" / "a.csv", "amfi_code,date,nav", "1,2026-01-01,1")
    drop(
        landing / "day=2" / "B.CSV", "nav,note,amfi_code,date", '2,"a\nb",2,2026-01-02'
    )
    (landing / "c.csv.gz").write_bytes(
        gzip.compress(b"amfi_code,date,nav\n3,2026-01-03,3")
    )
    append_parquet_file(
        landing / "tables",
        to_raw_table(schemas.NAV_HISTORY, [(1, 4, "2026-01-04", "4")]),
    )
    merged = arrivals.merge_prices(spark, str(landing), store)
    assert tuples(merged, "amfi_code", "nav") == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_ledger_records_each_file_once_and_preserves_record_lineage(
    spark, tmp_path, monkeypatch, caplog
):
    landing = tmp_path / "in box"
    store = str(tmp_path / "store")
    assert take_in_drops(spark, str(landing), store).isEmpty()
    price_lines = [
        "nav,date,amfi_code,note",
        '9,2026-01-02,1,"a\nb"',
        "0,2026-01-02,2,",
        "4,x,y,",
    ]
    drop(
        landing / "nav_history" / "2026" / "week 1+2" / "a.csv",
        *price_lines,
        price_lines[1],
    )
    drop(landing / "nav_history" / "header only.csv", price_lines[0])
    drop(landing / "fund_master" / "a.csv", "amfi_code,scheme_name", "1,One", ",None")
    drop(landing / "investor_transactions" / "blank.csv", "", "")
    drop(landing / "fund_master" / "notes.txt", "not CSV")
    original_append = BatchTable.append

    def fail_on_ledger_append(table, *args):
        if table.path.endswith("drop_ledger"):
            raise RuntimeError("stopped after the records were stored")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BatchTable, "append", fail_on_ledger_append)
        take_in_drops(spark, str(landing), store)
    assert tuples(take_in_drops(spark, str(landing), store).drop("file")) == [
        ("fund_master", "", 2, 0, 1, 1, None),
        ("nav_history", "2026/week 1+2", 4, 2, 2, 2, 18),
    ]
    records = (
        open_table(spark, store, "nav_history_records")
        .read()
        .orderBy("place")
        .collect()
    )
    assert [(row.nav, row.amfi_code, row.other_values["note"]) for row in records] == [
        ("9", "1", "a\nb"),
        ("0", "2", None),
        ("4", "y", None),
        ("9", "1", "a\nb"),
    ]
    assert records[0].file.endswith("/a.csv") and "notes.txt" in caplog.text


def test_type_inference_runs_cheap_checks_before_regex(spark):
    samples_by_type = {
        "int": ["+1", "1234567890"],
        "bigint": ["1234567890123456789"],
        "double": [
            "\t1 ",
            ".5",
            "1.",
            "1e3",
            "NaN",
            "Inf",
            "-Inf",
            "Infinity",
            "9" * 19,
        ],
        "date": ["2024-02-29"],
        "timestamp": ["2024-02-29T01:02:03"],
        "boolean": ["True", "false"],
        "string": ["Info", "2023-02-29", "é", ":"],
    }
    cases = [
        (text, data_type)
        for data_type, samples in samples_by_type.items()
        for text in samples
    ]
    df = spark.createDataFrame(cases, "text string, kind string")
    inferred = infer_column_type(col("text"))
    assert dict(df.groupBy("text").agg(inferred).collect()) == dict(cases)
    assert "WHEN rlike" not in str(inferred)
