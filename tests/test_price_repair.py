"""Tests for repairing synthetic price histories and reading the result as job input."""

import datetime as dt
import shutil

import pytest

from fundlake.errors import OutputPathConflictError
from fundlake.jobs.ingestion import publish_repaired_prices
from fundlake.jobs.inputs import Inputs
from fundlake.operators.price_repair import repair_prices
from tests.comparing import assert_same_rows, close_to, run_named_sql, tuples


def test_replaces_outliers_and_back_adjusts_prices_for_splits(frame):
    navs_by_fund = {1: [100, 1010, 104, 52, 54, 50, 5, 6], 2: [10, 11, 110], 3: [7]}
    rows = [
        (code, dt.date(2025, month, 1), float(nav))
        for code, navs in navs_by_fund.items()
        for month, nav in enumerate(navs, 1)
    ]
    repaired_df = repair_prices(
        frame(rows[::-1], "amfi_code long, date date, nav double")
    )
    expected = [(0.05, 5, "rescaled"), (0.05, 5, "replaced"), (0.05, 5.2, "rescaled")]
    expected += [(0.1, nav, "rescaled") for nav in (5.2, 5.4, 5)]
    expected += [(1, nav, "kept") for nav in (5, 6, 10, 11, 110, 7)]
    assert tuples(repaired_df, "split_factor", "adjusted_nav", "action") == [
        *map(close_to, expected)
    ]


def test_repaired_prices_overwrite_old_output_and_load_as_input(
    spark, market_dir, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "nav_history.parquet"))
    publish_repaired_prices(spark, market_dir, str(tmp_path))
    repairs = run_named_sql("nav_price_repair", market_dir)
    expected = repairs.select(["amfi_code", "date"]).append_column(
        "nav", repairs["adjusted_nav"]
    )
    assert_same_rows(
        Inputs(spark, market_dir, prices_dir=str(tmp_path)).prices(), expected
    )


def test_raw_prices_are_never_overwritten(spark, market_dir, tmp_path):
    raw_dir = shutil.copytree(market_dir, tmp_path / "raw")
    with pytest.raises(OutputPathConflictError, match="raw prices"):
        publish_repaired_prices(spark, str(raw_dir), f"{raw_dir}/")
