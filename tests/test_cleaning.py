"""Boundary tests for parsing and cleaning. All malformed input is synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from fundlake.errors import MissingInputError
from fundlake.functions import labels, parsing
from fundlake.operators import cleaning, dimensions, payloads
from fundlake.sources import schemas
from tests.comparing import assert_same_rows, tuples, values
from tests.market import BAD_DATES, BAD_NUMBERS, build_market, build_payload_body

LEAP_DAY = dt.date(2024, 2, 29)

PARSING_CASES = [
    (
        parsing.parse_date,
        {
            "2024-02-29": LEAP_DAY,
            "\u00a0\t2024-02-29\n": LEAP_DAY,
            "0999-01-02": dt.date(999, 1, 2),
        }
        | dict.fromkeys(
            [*BAD_DATES, "2023-02-29", "2024-02", "20240-1-01", "२०२४-०२-२९"]
        ),
    ),
    (
        parsing.parse_day_first_date,
        {"29-02-2024": LEAP_DAY, " 29-02-2024\u2003": LEAP_DAY}
        | dict.fromkeys(
            ["29-02-2023", "2024-02-29", "1-2-2024", "01-13-2024", "01-01-0000", None]
        ),
    ),
    (
        parsing.parse_number,
        {
            "12": 12.0,
            "\u00a0-1.5 ": -1.5,
            "+2.5e3": 2500.0,
            ".5": 0.5,
            "5.": 5.0,
            "1E-2": 0.01,
        }
        | dict.fromkeys(
            [*BAD_NUMBERS, ".", "1.2.3", "0x1p3", "1 2", "-1e999", "Infinity", "1e"]
        ),
    ),
    (
        parsing.parse_whole_number,
        {"101": 101, " 101.0": 101, "-7": -7, "9007199254740993": 2**53 + 1}
        | dict.fromkeys(["101.5", "", "x", "9" * 20]),
    ),
    (
        labels.normalize_transaction_type,
        {" sip\u00a0": "SIP", "REDEEM": "Redemption", "redemption\t": "Redemption"}
        | dict.fromkeys(["lump", "S.I.P.", "sip redeem", "", None], "Lumpsum"),
    ),
    (
        labels.normalize_kyc_status,
        {" Verified ": "Verified", "Failed\t": "Failed"}
        | dict.fromkeys(["verified", "FAILED", " Pending", None], "Pending"),
    ),
    (
        labels.normalize_risk_appetite,
        {" high ": "High", "LOW": "Low"}
        | dict.fromkeys(["very high", "", None], "Moderate"),
    ),
]


@pytest.mark.parametrize(("convert", "cases"), PARSING_CASES)
def test_text_conversions(frame, convert, cases):
    texts_df = frame([(text,) for text in cases], "text string")
    assert dict(texts_df.select("text", convert(col("text"))).collect()) == cases


def test_keeps_first_valid_price_and_reports_rejection_reasons(frame):
    history_df = frame(
        [
            (1, 1, "2024-02-29", "0"),
            (2, 1, "2024-02-29", "NaN"),
            (3, 1, " 2024-02-29", "99"),
            (4, 1, "2024-02-29", "98"),
            (5, 1, "2024-02-30", "x"),
            (6, None, "x", "x"),
        ],
        schemas.NAV_HISTORY,
    )
    assert tuples(cleaning.clean_prices(history_df)) == [(1, LEAP_DAY, 99.0)]
    assert tuples(cleaning.rejected_prices(history_df), "nav", "reason") == [
        ("0", "out_of_range"),
        ("NaN", "bad_number"),
        ("98", "duplicate"),
        ("x", "bad_date"),
        ("x", "missing_code"),
    ]


def test_clean_prices_accepts_typed_columns(frame):
    history_df = frame(
        [(1, 1, LEAP_DAY, float("nan")), (2, 1, LEAP_DAY, 1e-5)],
        "line_no long, amfi_code long, date date, nav double",
    )
    assert tuples(cleaning.clean_prices(history_df)) == [(1, LEAP_DAY, 1e-5)]


def test_performance_bounds_are_inclusive(frame):
    cases = [
        ("0.09", "1"),
        ("0.1", "100"),
        ("2.5", "100.01"),
        ("2.51", "1"),
        (None, "1"),
    ]
    cases += [("1", "-50"), ("1", "-50.01"), ("1", None)]
    rows = [
        {
            "line_no": code,
            "amfi_code": code,
            "expense_ratio_pct": ratio,
            "return_1yr_pct": return_pct,
        }
        for code, (ratio, return_pct) in enumerate(cases)
    ]
    cleaned_df = cleaning.clean_performance(frame(rows, schemas.SCHEME_PERFORMANCE))
    assert tuples(cleaned_df, "amfi_code", "is_anomaly") == [
        (1, 0),
        (2, 1),
        (5, 0),
        (6, 1),
        (7, 0),
    ]


@pytest.mark.parametrize(
    ("clean", "dataset"),
    [
        (cleaning.clean_transactions, schemas.INVESTOR_TRANSACTIONS),
        (cleaning.clean_performance, schemas.SCHEME_PERFORMANCE),
    ],
)
def test_cleaning_is_idempotent_and_raises_on_missing_measure_column(
    spark, clean, dataset
):
    cleaned_df = clean(spark.createDataFrame(build_market()[dataset.name]))
    assert_same_rows(clean(cleaned_df), cleaned_df)
    with pytest.raises(MissingInputError, match="Missing column"):
        clean(cleaned_df.drop("amount", "expense_ratio"))


def test_averages_closes_across_index_name_variants(frame):
    rows = [("2024-02-29", "Nifty 50", "100"), ("2024-02-29", "NIFTY50", "102")]
    closes_df = cleaning.clean_benchmarks(frame(rows, schemas.BENCHMARK_INDICES))
    assert tuples(closes_df) == [("NIFTY50", LEAP_DAY, 101.0)]


def test_fund_dimension_accepts_column_aliases_and_keeps_first_record(frame):
    master_df = frame(
        [(9, 1, "Later", "Low"), (2, 1, "First", None), (3, 2, None, "High")],
        "line_no long, amfi_code long, fund_name string, risk_grade string",
    )
    assert tuples(dimensions.build_dim_fund(master_df)) == [
        (1, "First", "Unknown", "Unknown", "Unknown"),
        (2, "Unknown", "Unknown", "Unknown", "High"),
    ]


def test_classifies_payload_errors(frame):
    valid_body = build_payload_body(("01-04-2026", "10"))
    responses = [
        (200, valid_body),
        (500, valid_body),
        (None, None),
        (200, valid_body[:-1]),
        (200, '{"data":[]}'),
    ]
    rows = [
        {"fetch_id": fetch_id, "status_code": status, "body": body}
        for fetch_id, (status, body) in enumerate(responses)
    ]
    parsed_df = payloads.parse_payloads(frame(rows, schemas.NAV_PAYLOADS))
    assert values(parsed_df, "problem") == [
        None,
        "request_failed",
        "request_failed",
        "unreadable_body",
        "no_data",
    ]


def test_rejects_trailing_content_after_valid_json(frame):
    suffixes = [
        ',"x":1',
        ',"closed":1}<html>',
        ",{}",
        ',{"seal":"0"}]}',
        "]}",
        " {}",
        ",null",
    ]
    rows = [
        {"status_code": 200, "body": build_payload_body(("01-04-2026", "10")) + suffix}
        for suffix in suffixes
    ]
    parsed_df = payloads.parse_payloads(frame(rows, schemas.NAV_PAYLOADS))
    assert values(parsed_df.select("problem"), "problem") == ["unreadable_body"] * len(
        suffixes
    )
