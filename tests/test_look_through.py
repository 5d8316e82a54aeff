"""Tests for investors' look-through stock exposure against hand-calculated values."""

from fundlake.operators.exposure import get_latest_holdings, stock_exposure
from fundlake.sources import schemas
from tests.comparing import close_to, tuples

POSITIONS_SCHEMA = (
    "investor_id string, amfi_code long, units double, current_value double"
)


def test_overlap_requires_two_funds_and_ties_break_by_symbol(frame):
    weights = [
        (1, "B", "first lot", 10.0),
        (1, "B", "first lot", 10.0),
        (1, "B", "more", 30.0),
    ]
    weights += [(1, "A", "", 10.0), (2, "A", "", 10.0), (2, None, "", 50.0)]
    holdings = [(*row[:3], None, row[3], None, None, "2026-03-31") for row in weights]
    holdings += [(2, "SOLD", "", None, 90.0, None, None, "2025-12-31")]
    holdings += [(2, "WEIGHTLESS", "", None, 0.0, None, None, "2026-06-30")]
    positions = [
        ("both", 1, 1.0, 100.0),
        ("both", 2, 1.0, 300.0),
        ("both", 3, 1.0, 100.0),
    ]
    positions += [
        ("cash", 3, 1e-6, 50.0),
        ("cash", 1, -2.0, -200.0),
        ("gone", 1, 0.0, 0.0),
    ]
    exposure_df = stock_exposure(
        frame(positions, POSITIONS_SCHEMA),
        get_latest_holdings(frame(holdings, schemas.PORTFOLIO_HOLDINGS)),
    )
    assert tuples(exposure_df) == [
        close_to(("both", 500, 2, 80, 40, "A", 0.08)),
        ("cash", 50, 0, 0, 0, None, None),
    ]


def test_exposure_aggregates_across_arrow_batches_without_exploding_holdings(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    positions_df = session.range(60).selectExpr(
        "string(id DIV 20) AS investor_id",
        "id % 20 AS amfi_code",
        "1d AS units",
        "5d AS value",
    )
    holdings_df = session.range(20).selectExpr(
        "id AS amfi_code",
        "stack(3, 'A', 10d, 'B', 10.000000001d, string(id), 30d) AS (stock_symbol, weight_pct)",
    )
    exposure_df = stock_exposure(
        positions_df.withColumnRenamed("value", "current_value"), holdings_df
    )
    exposure_df.explain()
    assert "Generate inline" not in capsys.readouterr().out
    expected = (100, 22, 50.000000001, 20.000000001, "A", 0.1)
    assert tuples(exposure_df) == [
        close_to((investor, *expected)) for investor in "012"
    ]
