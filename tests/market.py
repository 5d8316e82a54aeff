"""Small, fully synthetic market datasets covering edge cases and malformed rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fundlake.sources import schemas
from fundlake.sources.schemas import Dataset

START = dt.date(2025, 1, 1)
END = dt.date(2026, 3, 31)

REGULAR_FUND_CODES = tuple(range(1, 9))
TWIN_OF_1 = 11
CONSTANT = 12
ALSO_CONSTANT = 13
PAUSED = 14
SLIPPED = 15
ONE_PRICE = 21
TWO_PRICES = 22
ALSO_TWO_PRICES = 23
LATE = 24
CLOSED_ON_LEAP_DAY = 25
DOUBLING = 31
WOBBLING = 32
UNLISTED = 41
UNPRICED = 42

BAD_DATES = (
    None,
    "",
    "N/A",
    "2025-02-30",
    "27/03/2025",
    "2025-3-4",
    "2025-03-04T10",
    "0000-01-01",
)
BAD_NUMBERS = (
    None,
    "",
    "NA",
    "NaN",
    "inf",
    "-",
    "1,204.50",
    "12.4%",
    "₹750",
    "12d",
    "1e999",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_raw_table(dataset: Dataset, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the dataset's raw schema from dicts or column-ordered tuples."""
    schema = pa.schema(
        (name, _ARROW_TYPES.get(dtype, pa.string()))
        for name, dtype in dataset.columns.items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(dataset.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_parquet_file(directory: Path, table: pa.Table) -> None:
    """Write the table as a new Parquet part file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    )


def shuffle_and_split(table: pa.Table, num_parts: int) -> list[pa.Table]:
    """Shuffle the rows with a fixed seed and split them into ``num_parts`` tables."""
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return [
        table.take(pa.array(indices[part::num_parts], pa.int64()))
        for part in range(num_parts)
    ]


def write_market(output_dir: Path) -> None:
    """Shuffle each dataset and write it as a directory of two Parquet files."""
    for name, table in build_market().items():
        for part in shuffle_and_split(table, 2):
            append_parquet_file(output_dir / f"{name}.parquet", part)


def build_market() -> dict[str, pa.Table]:
    """Build all raw tables, keyed by dataset name."""
    month_rows = [{"month": "2025-01"}, {"month": "2025-01"}, {"month": ""}, {}]
    dataset_rows = [
        (schemas.NAV_HISTORY, _add_line_numbers(_build_price_rows())),
        (schemas.FUND_MASTER, _add_line_numbers(_build_fund_master_rows())),
        (schemas.SCHEME_PERFORMANCE, _add_line_numbers(_build_performance_rows())),
        (schemas.BENCHMARK_INDICES, _build_index_close_rows()),
        (schemas.INVESTOR_TRANSACTIONS, _build_transaction_rows()),
        (schemas.AUM_BY_FUND_HOUSE, _build_aum_rows()),
        (schemas.PORTFOLIO_HOLDINGS, _build_holding_rows()),
        (schemas.NAV_PAYLOADS, _build_payload_rows()),
        (schemas.ADVICE_REQUESTS, _build_request_rows()),
        (schemas.FUND_UNIVERSES, _build_universe_rows()),
        (
            schemas.MONTHLY_SIP_INFLOWS,
            [*month_rows, ("2025-02", float("nan"), float("inf"), -0.0)],
        ),
        (
            schemas.INDUSTRY_FOLIO_COUNT,
            [*month_rows, ("2025-04", 1.5, 0.0), ("2025-07", 1.5, -0.0)],
        ),
    ]
    return {dataset.name: to_raw_table(dataset, rows) for dataset, rows in dataset_rows}


def build_payload_body(*prices: tuple[str | None, str | None]) -> str:
    """Build a well-formed price API response from ``(date, nav)`` pairs; ``None`` omits a field."""
    data = [
        {k: v for k, v in zip(("date", "nav"), price) if v is not None}
        for price in prices
    ]
    return json.dumps({"meta": {"title": "x"}, "data": data})


def _add_line_numbers(rows: list[dict]) -> list[dict]:
    return [row | {"line_no": 3 * index + 2} for index, row in enumerate(rows)]


def _list_trading_days(start: dt.date = START, end: dt.date = END) -> list[dt.date]:
    days = (start + dt.timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def _generate_random_walk(
    seed: int, days: list[dt.date], beta: float = 1.0
) -> dict[dt.date, float]:
    rng = random.Random(seed)
    price = 50.0 + seed
    prices = {}
    for day in days:
        market_return = random.Random(day.toordinal()).gauss(0.0006, 0.008)
        price *= 1 + beta * market_return + rng.gauss(0.0002, 0.003)
        prices[day] = round(price, 4)
    return prices


def _build_price_rows() -> list[dict]:
    days = _list_trading_days()
    series = {
        code: _generate_random_walk(code, days, code / 6)
        for code in (*REGULAR_FUND_CODES, SLIPPED, UNLISTED)
    }
    series[SLIPPED][days[40]] *= 100
    del series[2][days[7]]
    series |= {
        TWIN_OF_1: series[1],
        CONSTANT: dict.fromkeys(days, 10.0),
        ALSO_CONSTANT: dict.fromkeys(days, 0.1),
        PAUSED: _generate_random_walk(PAUSED, days[:100] + days[190:]),
        ONE_PRICE: {END: 10.0},
        TWO_PRICES: {days[-2]: 10.0, END: 9.0},
        ALSO_TWO_PRICES: {days[-2]: 10.0, END: 10.5},
        LATE: _generate_random_walk(LATE, days[250:]),
        CLOSED_ON_LEAP_DAY: _generate_random_walk(
            7, _list_trading_days(dt.date(2019, 1, 3), dt.date(2024, 2, 29))[::5]
        ),
        DOUBLING: dict(zip(days, (1.0, 2.0, 4.0, 8.0))),
        WOBBLING: dict(zip(days, (5.0, 6.0, 5.5, 7.0))),
    }
    rows = [
        (code, str(day), str(nav))
        for code in series
        for day, nav in series[code].items()
    ]
    leading_rows = [(3, "2025-01-06", nav) for nav in (*BAD_NUMBERS, "0", "-4")]
    leading_rows += [
        (4, "\t2025-01-04\u00a0", " 5.45e1 "),
        (UNPRICED, "2025-01-06", "0"),
    ]
    trailing_rows = [(5, day, "10") for day in BAD_DATES] + [(None, "2025-01-06", "10")]
    trailing_rows += [(1, "2025-01-06", "999"), rows[0], rows[0]]
    return [
        dict(zip(("amfi_code", "date", "nav"), row))
        for row in leading_rows + rows + trailing_rows
    ]


def _build_fund_master_rows() -> list[dict]:
    columns = ("amfi_code", "fund_house", "scheme_name", "category", "sub_category")
    columns += ("risk_category", "expense_ratio_pct")
    rows = [
        (8, "North", "North Large Cap (Direct)", "Equity", "Large", "High", "0.5"),
        (1, "North", "North Large Cap (Regular)", "Equity", "Large", "High", " 1.5"),
        (2, "North", 'North "Core" Bond, Series\n2', "Debt", "Bond", "Low", "0.5"),
        (3, "Søuth, Ltd", "Søuth Smallcap\r\nFund", "EQUITY", "Small", "High", "2.2"),
        (
            4,
            "Søuth, Ltd",
            " Balanced \\ Blend\r ",
            "Hybrid (equity-led)",
            "Large",
            "high",
            "n/a",
        ),
        (5, "West", "Shared Name", "Hybrid", "Large", "High", "1"),
        (6, "West", "Shared Name", "Equity", "Large ", "Moderate", "1.0"),
        (7, None, None, None, None, None, None),
        (7, "West", "Listed Again", "Equity", "Large", "Low", "0.2"),
        (None, "East", "No Code", "Equity", "Large", "Low", "0.2"),
        (TWIN_OF_1, "North", "Shared Name", "Equity", "Large", "High", "1.5"),
        (CONSTANT, "West", "Still Water Liquid", "Debt", "Bond", "Low", "0.1"),
        (
            ALSO_CONSTANT,
            "West",
            "#Still Air Liquid",
            "Debt",
            "Bond",
            "Moderate ",
            "0.1",
        ),
        (PAUSED, "north", "", "Equity", "", "Very High", "0.9"),
        (SLIPPED, "North", "NA", "Equity", "Small", "Very High", "0.9"),
        (ONE_PRICE, "West", "Long " * 400, "Equity", "Small", "Moderate", "0.9"),
        (TWO_PRICES, "West", "Young Fund", "Debt", "Bond", "Moderately High", "0.9"),
        (LATE, "West", "Late Bloomer", "Equity", "Small", "Moderately High", "0.9"),
        (
            CLOSED_ON_LEAP_DAY,
            "West",
            "Old Timer",
            "Equity",
            None,
            "Moderately High",
            "0.9",
        ),
        (UNPRICED, "West", "Never Priced", "Equity", "Small", "Very High", "0.9"),
        *(
            (code, "West", f"Draft {code}", "Debt", "Bond", None, None)
            for code in range(50, 57)
        ),
    ]
    records = [dict(zip(columns, row), launch_date="2020-01-01") for row in rows]
    return [*records, records[0]]


def _build_performance_rows() -> list[dict]:
    expense_ratios = ("0.1", "2.5", "0.09", "2.51", "1.0", "0.99", "0.5", "x")
    returns = ("100", "100.01", "-50", "12", "-50.01", None, "NaN", "7.5")
    rows = [
        *zip(REGULAR_FUND_CODES, expense_ratios, returns),
        (1, "0.7", "3"),
        (8, "0.7", "3"),
        (None, "0.5", "1"),
    ]
    rows += [
        (code, "0.1", "-50")
        for code in (TWIN_OF_1, PAUSED, LATE, UNLISTED, UNPRICED, 999)
    ]
    columns = ("amfi_code", "expense_ratio_pct", "return_1yr_pct")
    return [
        dict(zip(columns, row), return_3yr_pct=" 9 ", alpha=float("nan"))
        for row in rows
    ]


def _build_index_close_rows() -> list[tuple]:
    days = _list_trading_days()
    indices = {
        "Nifty 50": _generate_random_walk(100, days[3:]),
        "NIFTY 100": _generate_random_walk(101, days[:20] + days[22:-2]),
        "Other": _generate_random_walk(102, [dt.date(2025, 1, 4), *days])
        | {days[9]: 0.0},
    }
    rows = [
        (str(day), name, str(close))
        for name in indices
        for day, close in indices[name].items()
    ]
    rows += [("2025-02-03", " nifty50", "150"), ("2025-02-08", None, "1")]
    return rows + [("2025-02-09", "NIFTY50", close) for close in BAD_NUMBERS]


def _build_transaction_rows() -> list[tuple]:
    rng, rows = random.Random(5), []
    for investor_index in range(40):
        day, interval_days = START + dt.timedelta(rng.randrange(-400, 200)), rng.choice(
            (30, 35, 36)
        )
        funds = rng.sample((*REGULAR_FUND_CODES, PAUSED, UNLISTED, UNPRICED), 2)
        for _ in range(rng.randrange(1, 26)):
            txn_type = rng.choice(
                ("SIP",) * 9 + (" sip\u00a0", "Sip\t", "REDEEM", "S.I.P.", None)
            )
            kyc_status = rng.choice(
                ("Verified",) * 4 + (" Verified\t", "verified", "Failed ", None)
            )
            amount, state = str(rng.randrange(1, 9) * 250.5), rng.choice(
                ("Aa", "aa ", "", None)
            )
            rows.append(
                (
                    f"I{investor_index}",
                    str(day),
                    rng.choice(funds),
                    txn_type,
                    amount,
                    state,
                    kyc_status,
                )
            )
            day += dt.timedelta(interval_days)
    rows += [
        (investor_id, "2021-05-05", 1, "SIP", "1e2")
        for investor_id in (None, "", "I1 ")
        for _ in range(3)
    ]
    rows += [
        ("edge", str(END), 1, "SIP", "100"),
        ("edge", "2025-02-26", SLIPPED, "SIP", "100"),
    ]
    rows += [
        ("edge", str(START), DOUBLING, "SIP", "100"),
        ("edge", str(END), 1, "redeem", "900"),
    ]
    rows += [("bad", day, 1, "SIP", "100") for day in BAD_DATES]
    rows += [
        ("bad", str(END), 1, "SIP", amount) for amount in (*BAD_NUMBERS, "0", "-5")
    ]
    return [*rows, ("bad", str(END), None, "SIP", "1"), ()]


def _build_aum_rows() -> list[tuple]:
    rows = [
        ("2025-03-31", "North", "100"),
        ("2025-03-31", "North", "100"),
        ("2025-06-30", "North", "300"),
        ("2025-06-30", "North", "310.5"),
        ("2025-03-31", "Søuth, Ltd", "-20"),
        ("2025-03-31", "West", " 7e1"),
        ("2018-12-31", "West", "0"),
        ("2025-03-31", "Unknown", "5"),
        ("2025-03-31", "NORTH", "9"),
        ("2017-03-31", None, "9"),
        ("2025-09-30", "West", "NA"),
        ("soon", "West", "9"),
    ]
    return [(day, fund_house, None, aum) for day, fund_house, aum in rows]


def _build_holding_rows() -> list[tuple]:
    holdings = [
        ("A", "Tech", 0.1),
        ("B", "Tech", 0.2),
        ("C", "Banks", 0.3),
        ("C", "Banks", 0.3),
    ]
    holdings += [
        ("D", None, 0.25),
        ("E", "tech", 0.05),
        ("F", "Oil", 0.0),
        ("G", "Oil", None),
    ]
    holdings += [
        ("H", "Oil", float("nan")),
        ("I", "Oil", float("inf")),
        ("J", "Oil", -1.0),
    ]
    portfolios = [
        (1, str(END)),
        (2, str(END)),
        (2, f"{END} "),
        (3, "x"),
        (None, str(END)),
    ]
    return [
        (code, stock, stock, sector, weight, 1.0, 1.0, day)
        for code, day in portfolios
        for stock, sector, weight in holdings
    ]


def _build_payload_rows() -> list[tuple]:
    long_body = build_payload_body(
        ("03-04-2026", "12"), ("30-03-2026", "11"), ("27-03-2026", "10")
    )
    short_body = build_payload_body(
        ("02-04-2026", "13"), ("02-04-2026", "14"), (" 01-04-2026", "1.2e1")
    )
    invalid_prices = [
        ("2026-04-01", "5"),
        ("31-04-2026", "5"),
        ("01-04-2026", "0"),
        (None, None),
    ]
    invalid_prices_body = build_payload_body(*invalid_prices)
    unusable_bodies = [
        None,
        "",
        "null",
        "<html></html>",
        "{}",
        '{"data":[]}',
        '{"data":[1]}',
        f"[{long_body}]",
    ]
    unusable_bodies += [
        '{"data":[{},null]}',
        '{"data":{"nav":"1"}}',
        long_body.replace('"', "'"),
    ]
    unusable_bodies += [
        long_body[:-1],
        long_body[:-2],
        long_body[:70],
        long_body + "}",
        long_body + " trailing",
    ]
    responses = [
        (1, 1, 200, long_body),
        (1, 2, 200, short_body),
        (1, 3, 500, long_body),
        (1, 4, None, long_body),
    ]
    responses += [
        (2, 1, 200, short_body),
        (2, 1, 200, long_body),
        (3, 1, 200, invalid_prices_body),
        (4, 1, 404, long_body),
    ]
    responses += [
        (CLOSED_ON_LEAP_DAY, 2, 200, long_body),
        (CLOSED_ON_LEAP_DAY, 1, 200, short_body),
    ]
    responses += [
        (777, 1, 200, long_body),
        *((2, 5, 200, body) for body in unusable_bodies),
    ]
    rows = [
        (
            fetch_id,
            code,
            f"Label {code}",
            dt.datetime(2026, 4, day, tzinfo=dt.UTC),
            status,
            body,
        )
        for fetch_id, (code, day, status, body) in enumerate(responses)
    ]
    return rows + rows[:3]


def _build_request_rows() -> list[tuple]:
    requests = [
        (" LOW\t", None),
        ("very high", []),
        ("high\u00a0", ["large cap", "BOND", "large cap"]),
        (None, ["large cap", "BOND", "large cap"]),
        ("Hígh", [None, "cap (", "no such fund", "small ?cap"]),
        ("Low", ["(liquid|shared)", r"direct\)$", "^søuth"]),
        ("High", ["Draft [0-9]+"]),
        ("High", ["old timer", ""]),
        ("High", ["unknown", "late|NA"]),
    ]
    return [
        (request_id, ("I1", None)[request_id % 2], *request)
        for request_id, request in enumerate(requests)
    ]


def _build_universe_rows() -> list[tuple]:
    universes = [
        [
            (1, 0.2),
            (2, 0.3),
            (3, 0.1),
            (3, 0.1),
            (4, None),
            (5, -1.0),
            (None, 0.5),
            (999, 0.5),
        ],
        [
            (code, 1.0)
            for code in (*REGULAR_FUND_CODES, TWIN_OF_1, CONSTANT, PAUSED, SLIPPED)
        ],
        [(1, 0.5), (TWIN_OF_1, 0.5)],
        [(CONSTANT, 0.5), (ALSO_CONSTANT, 0.5)],
        [(CONSTANT, 1.0), (6, 0.0), (LATE, 1.0)],
        [(6, float("nan")), (7, float("inf")), (LATE, 1.0)],
        [(DOUBLING, 0.5), (WOBBLING, 0.5)],
        [(WOBBLING, 0.5), (8, 0.5), (PAUSED, 2.0)],
        [(TWO_PRICES, 0.5), (ALSO_TWO_PRICES, 0.5)],
        [(1, 0.5), (2, 0.5), (CLOSED_ON_LEAP_DAY, 0.5)],
        [(1, 1.0)],
        [(None, 1.0), (UNPRICED, 1.0)],
    ]
    return [
        (universe_id, *member)
        for universe_id, members in enumerate(universes)
        for member in members
    ]
